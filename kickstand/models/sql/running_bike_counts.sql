SELECT
    station_id, event_at::date AS event_date, event_at, delta,
    row_number() OVER so_far AS event_no,
    (sum(delta) OVER so_far)::bigint AS bikes
FROM station_visits
WINDOW so_far AS (
    PARTITION BY station_id, event_at::date ORDER BY event_at, delta ROWS UNBOUNDED PRECEDING
)
