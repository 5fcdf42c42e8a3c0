SELECT
    start_station_id, end_station_id, is_round_trip,
    count() AS trip_count,
    count() FILTER (user_type = 'member') AS member_trips,
    count() FILTER (user_type = 'casual') AS casual_trips,
    count() FILTER (user_type IS NULL OR user_type NOT IN ('member', 'casual')) AS other_trips,
    casual_trips / trip_count AS casual_share,
    favg(trip_duration_minutes) FILTER (user_type = 'member') AS member_avg_minutes,
    favg(trip_duration_minutes) FILTER (user_type = 'casual') AS casual_avg_minutes
FROM fct_trips
WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY start_station_id, end_station_id, is_round_trip
