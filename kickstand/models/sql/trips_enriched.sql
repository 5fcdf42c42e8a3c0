WITH resolved AS (
    SELECT
        trip.*,
        if(left(start_station_id, 2) IN ('JC', 'HB'), NULL, {
            'id': coalesce(a.canonical_id, start_station_id),
            'name': start_station_name, 'lat': start_lat, 'lng': start_lng
        }) AS origin,
        if(left(end_station_id, 2) IN ('JC', 'HB'), NULL, {
            'id': coalesce(b.canonical_id, end_station_id),
            'name': end_station_name, 'lat': end_lat, 'lng': end_lng
        }) AS goal
    FROM stage_trips AS trip
    LEFT JOIN canonical_ids AS a ON a.station_id = start_station_id
    LEFT JOIN canonical_ids AS b ON b.station_id = end_station_id
    WHERE trip_duration_minutes >= 1 AND trip_duration_minutes < 120
)
SELECT
    ride_id, rideable_type, user_type, started_at, ended_at, trip_duration_minutes,
    origin.id AS start_station_id, origin.name AS start_station_name,
    origin.lat AS start_lat, origin.lng AS start_lng,
    goal.id AS end_station_id, goal.name AS end_station_name,
    goal.lat AS end_lat, goal.lng AS end_lng,
    started_at::date AS trip_date,
    hour(started_at)::int AS trip_hour,
    dayname(started_at) AS day_of_week,
    isodow(started_at) >= 6 AS is_weekend,
    origin.id = goal.id AS is_round_trip,
    2 * 6374.59574 * asin(sqrt(
        sin(radians(goal.lat - origin.lat) / 2) ** 2
        + cos(radians(origin.lat)) * cos(radians(goal.lat))
        * sin(radians(goal.lng - origin.lng) / 2) ** 2
    )) AS trip_distance_km
FROM resolved
