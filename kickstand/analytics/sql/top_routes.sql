SELECT
    (row_number() OVER (ORDER BY trip_count DESC, start_station_id, end_station_id))::int
        AS route_rank,
    start_station_id, start_station_name, end_station_id, end_station_name,
    trip_count, avg_duration_minutes,
    trip_count / sum(trip_count) OVER () AS trip_share
FROM agg_routes
QUALIFY route_rank <= 100
