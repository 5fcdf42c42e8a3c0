SELECT
    start_station_id AS station_id, count(*) AS trip_count,
    quantile_cont(trip_duration_minutes, 0.5) AS p50_minutes,
    quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes,
    quantile_cont(trip_duration_minutes, 0.99) AS p99_minutes
FROM fct_trips
GROUP BY ROLLUP (start_station_id)
HAVING trip_count > 0 AND (start_station_id IS NOT NULL OR grouping(start_station_id) = 1)
