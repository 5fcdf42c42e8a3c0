WITH typed AS (
    SELECT
        '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?' AS time_format,
        '-?\d+(\.\d+)?' AS number_format,
        nullif(ride_id, '') AS ride_id,
        nullif(rideable_type, '') AS rideable_type,
        nullif(member_casual, '') AS user_type,
        CASE WHEN regexp_full_match(started_at, time_format) AND started_at NOT LIKE '0000%'
            THEN try_cast(started_at AS timestamp) END AS started_at,
        CASE WHEN regexp_full_match(ended_at, time_format) AND ended_at NOT LIKE '0000%'
            THEN try_cast(ended_at AS timestamp) END AS ended_at,
        nullif(start_station_id, '') AS start_station_id,
        nullif(start_station_name, '') AS start_station_name,
        nullif(end_station_id, '') AS end_station_id,
        nullif(end_station_name, '') AS end_station_name,
        CASE WHEN regexp_full_match(start_lat, number_format) THEN try_cast(start_lat AS double) END
            AS start_lat,
        CASE WHEN regexp_full_match(start_lng, number_format) THEN try_cast(start_lng AS double) END
            AS start_lng,
        CASE WHEN regexp_full_match(end_lat, number_format) THEN try_cast(end_lat AS double) END
            AS end_lat,
        CASE WHEN regexp_full_match(end_lng, number_format) THEN try_cast(end_lng AS double) END
            AS end_lng
    FROM trips_raw
)
SELECT
    ride_id, rideable_type, user_type, started_at, ended_at,
    date_sub('second', started_at, ended_at) / 60 AS trip_duration_minutes,
    start_station_id, start_station_name, start_lat, start_lng,
    end_station_id, end_station_name, end_lat, end_lng
FROM typed
