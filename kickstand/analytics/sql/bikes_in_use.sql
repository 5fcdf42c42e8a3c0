WITH marks AS (
    SELECT started_at AS moment, 1 AS delta FROM fct_trips
    UNION ALL
    SELECT ended_at, -1 FROM fct_trips
    UNION ALL
    SELECT unnest(generate_series(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)), 0
    FROM fct_trips
),
levels AS (SELECT moment, delta, sum(delta) OVER (ORDER BY moment) AS bikes FROM marks)
SELECT
    date_trunc('hour', moment) AS hour_start,
    max(bikes)::bigint AS peak_bikes,
    first(moment ORDER BY bikes DESC, moment) AS peak_at,
    count(*) FILTER (delta = 1) AS trips_started
FROM levels
GROUP BY hour_start
HAVING peak_bikes > 0
