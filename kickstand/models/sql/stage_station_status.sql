WITH readings AS (
    SELECT DISTINCT ON (station_id, observed_at) *
    FROM station_status
    WHERE station_id != '' AND bikes_available >= 0 AND docks_available >= 0
    ORDER BY bikes_available DESC, docks_available DESC
)
SELECT
    station_id, observed_at, bikes_available, docks_available,
    if(
        lead(observed_at) OVER later <= observed_at + INTERVAL 6 HOUR,
        lead(observed_at) OVER later,
        NULL
    ) AS valid_until
FROM readings
WINDOW later AS (PARTITION BY station_id ORDER BY observed_at)
