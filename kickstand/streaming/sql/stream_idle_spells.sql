SELECT *, date_sub('second', idle_from, idle_until) AS idle_seconds
FROM (
    SELECT
        station_id, event_at AS idle_from,
        lead(event_at) OVER (PARTITION BY station_id ORDER BY event_at) AS idle_until
    FROM station_visits
)
WHERE idle_seconds >= 24 * 3600
