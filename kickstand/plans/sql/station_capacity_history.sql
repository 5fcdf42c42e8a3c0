SELECT
    area_id, station_id, fetched_at AS valid_from,
    lead(fetched_at) OVER (PARTITION BY area_id, station_id ORDER BY fetched_at) AS valid_to,
    capacity
FROM feed_presence
WHERE is_listed != was_listed OR capacity IS DISTINCT FROM old_capacity
QUALIFY is_listed
