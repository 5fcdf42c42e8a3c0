WITH RECURSIVE links AS (
    SELECT unnest([station_a, station_b]) AS src, unnest([station_b, station_a]) AS dst
    FROM corridor_imbalance
    WHERE trips_ab + trips_ba >= 5
),
reached (station_id, origin) AS (
    SELECT station_id, station_id FROM dim_stations
    UNION
    SELECT dst, origin FROM reached JOIN links ON src = station_id WHERE origin < dst
)
SELECT
    station_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY station_id
