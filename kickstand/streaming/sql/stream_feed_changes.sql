SELECT
    area_id, station_id, fetched_at
        AS changed_at,
    CASE WHEN NOT was_listed THEN 'added' WHEN NOT is_listed THEN 'removed' ELSE 'resized' END AS change,
    old_capacity, capacity AS new_capacity
FROM feed_presence
WHERE is_listed != was_listed OR capacity IS DISTINCT FROM old_capacity
