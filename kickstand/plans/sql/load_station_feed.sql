SELECT
    entry.short_name AS station_id, entry.name AS station_name, entry.capacity AS capacity,
    entry.lat AS lat, entry.lon AS lng
FROM (
    SELECT unnest(stations) AS entry
    FROM (
        SELECT * FROM good_feed_pulls
        QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY area_id)
    )
)
