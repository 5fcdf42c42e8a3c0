SELECT DISTINCT *
FROM stage_trips
WHERE ride_id IS NOT NULL AND trip_duration_minutes IS NOT NULL
