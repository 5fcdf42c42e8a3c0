WITH versions AS (
    SELECT
        ride_id, loaded_at, nullif(member_casual, '') AS user_type,
        try_cast(regexp_extract(
            COLUMNS(['started_at', 'ended_at']),
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$'
        ) AS timestamp)
    FROM trips_raw
    WHERE ride_id != ''
),
rides AS (
    SELECT DISTINCT ON (ride_id) *
    FROM versions
    ORDER BY ride_id, loaded_at DESC, started_at DESC NULLS LAST, ended_at DESC NULLS LAST,
        user_type DESC NULLS LAST
)
SELECT
    started_at::date AS trip_date, user_type, count(*) AS ride_count,
    count(*) FILTER (date_sub('second', started_at, ended_at) BETWEEN 60 AND 7199) AS valid_rides
FROM rides
GROUP BY ALL
