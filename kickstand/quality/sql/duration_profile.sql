WITH bands (band, low, high) AS (
    VALUES ('unknown', NULL, NULL), ('negative', -1e18, 0), ('too_short', 0, 1),
        ('valid', 1, 120), ('too_long', 120, 1e18)
),
trips AS (SELECT trip_duration_minutes AS minutes, 1 AS one FROM stage_trips)
SELECT band, count(one) AS trip_count, count(one) / nullif(sum(count(one)) OVER (), 0) AS share
FROM bands
LEFT JOIN trips ON (minutes >= low AND minutes < high) OR (minutes IS NULL AND low IS NULL)
GROUP BY band
