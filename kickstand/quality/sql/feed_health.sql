WITH pulls AS (
    SELECT
        *,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN try_cast(body AS json) IS NULL THEN 'unreadable'
            WHEN json_array_length(try_cast(body AS json), '$.data.stations') > 0 THEN 'good'
            ELSE 'empty'
        END AS verdict
    FROM station_feed
)
SELECT
    area_id, count(*) AS n_pulls,
    count(*) FILTER (verdict = 'failed') AS n_request_failed,
    count(*) FILTER (verdict = 'unreadable') AS n_unreadable,
    count(*) FILTER (verdict = 'empty') AS n_no_stations,
    max(fetched_at) AS last_pull_at,
    max(fetched_at) FILTER (verdict = 'good') AS last_good_at,
    date_sub('second', last_good_at, last_pull_at) AS lag_seconds
FROM pulls
GROUP BY area_id
