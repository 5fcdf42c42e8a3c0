SELECT
    least(start_station_id, end_station_id) AS station_a,
    greatest(start_station_id, end_station_id) AS station_b,
    sum(if(start_station_id < end_station_id, trip_count, 0))::bigint AS trips_ab,
    sum(trip_count)::bigint - trips_ab AS trips_ba,
    trips_ab - trips_ba AS net_to_b,
    abs(net_to_b) / (trips_ab + trips_ba) AS imbalance_ratio
FROM agg_routes
WHERE start_station_id != end_station_id
GROUP BY station_a, station_b
