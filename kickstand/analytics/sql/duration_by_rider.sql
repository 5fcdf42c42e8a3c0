SELECT
    user_type, count(*) AS trip_count,
    avg(trip_duration_minutes) AS mean_minutes, median(trip_duration_minutes) AS median_minutes
FROM fct_trips
GROUP BY user_type
