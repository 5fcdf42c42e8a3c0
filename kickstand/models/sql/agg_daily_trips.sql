SELECT started_at::date AS trip_date, count() AS trip_count
FROM stage_trips
GROUP BY ALL
