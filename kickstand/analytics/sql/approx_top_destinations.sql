SELECT
    start_station_id, end_station_id,
    (sum(trip_count) OVER (PARTITION BY start_station_id))::bigint AS station_trips,
    trip_count AS estimated_trips
FROM agg_routes
QUALIFY 20 * trip_count >= station_trips
