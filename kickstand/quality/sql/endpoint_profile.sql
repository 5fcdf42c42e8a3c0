SELECT
    side, rideable_type,
    CASE
        WHEN station_id[:2] IN ('JC', 'HB') THEN 'out_of_network'
        WHEN station_id IS NOT NULL THEN 'station'
        WHEN lat + lng IS NOT NULL THEN 'dockless'
        ELSE 'missing'
    END AS kind,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY side, rideable_type) AS share
FROM staged_ends
GROUP BY side, rideable_type, kind
