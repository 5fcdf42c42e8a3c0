WITH states AS (
    SELECT *, CASE
        WHEN bikes_available = 0 AND docks_available > 0 THEN 'empty'
        WHEN docks_available = 0 AND bikes_available > 0 THEN 'full'
    END AS state
    FROM stage_station_status
    WHERE valid_until IS NOT NULL AND station_id[:2] NOT IN ('JC', 'HB') AND state IS NOT NULL
), breaks AS (
    SELECT *, observed_at IS DISTINCT FROM lag(valid_until) OVER so_far AS begins
    FROM states WINDOW so_far AS (PARTITION BY station_id, state ORDER BY observed_at)
), numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY station_id, state ORDER BY observed_at) AS spell
    FROM breaks
)
SELECT
    station_id, min(observed_at) AS failed_from, max(valid_until) AS failed_until, state,
    date_sub('second', failed_from, failed_until) AS failure_seconds,
    station_id IN (SELECT station_id FROM imbalance_watchlist) AS on_watchlist,
    station_id IN (SELECT station_id FROM peak_day_breaches) AS has_breach
FROM numbered
GROUP BY station_id, state, spell
HAVING failure_seconds >= 3600
