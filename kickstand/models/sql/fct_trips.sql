SELECT
    ride_id, start_station_id, end_station_id, user_type, rideable_type, started_at, ended_at,
    trip_date, trip_hour, day_of_week, is_weekend, is_round_trip,
    trip_duration_minutes, trip_distance_km
FROM trips_enriched
