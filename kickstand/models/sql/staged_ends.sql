SELECT
    'start' AS side, rideable_type, trip_duration_minutes,
    start_station_id AS station_id, start_station_name AS station_name,
    start_lat AS lat, start_lng AS lng
FROM stage_trips
UNION ALL
SELECT
    'end', rideable_type, trip_duration_minutes, end_station_id, end_station_name, end_lat, end_lng
FROM stage_trips
