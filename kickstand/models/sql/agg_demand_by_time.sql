SELECT
    day_of_week, trip_hour, is_weekend, user_type,
    count() AS trip_count,
    round(favg(trip_duration_minutes)::decimal(30, 10), 2)::double AS avg_duration_minutes,
    round(favg(trip_distance_km), 2) AS avg_distance_km
FROM fct_trips
GROUP BY ALL
