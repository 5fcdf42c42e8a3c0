-- Each station that an area ever listed, at each of the area's pulls, and one pull earlier.
WITH listings AS (
    SELECT
        area_id, pull_id, entry.short_name AS station_id, max(nullif(entry.capacity, 0)) AS capacity
    FROM (SELECT area_id, pull_id, unnest(stations) AS entry FROM good_feed_pulls)
    WHERE station_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    area_id, station_id, fetched_at, capacity,
    listings.pull_id IS NOT NULL AS is_listed,
    lag(listings.pull_id) OVER pulls IS NOT NULL AS was_listed,
    lag(capacity) OVER pulls AS old_capacity
FROM good_feed_pulls
JOIN (SELECT DISTINCT area_id, station_id FROM listings) USING (area_id)
LEFT JOIN listings USING (area_id, pull_id, station_id)
WINDOW pulls AS (PARTITION BY area_id, station_id ORDER BY fetched_at)
