SELECT
    station_id,
    CASE
        WHEN listed.list_rows IS NULL THEN 'trips_only'
        WHEN used.appearance_count IS NULL THEN 'list_only'
        WHEN listed.capacity IS NULL THEN 'no_capacity'
        ELSE 'matched'
    END AS status,
    ifnull(used.appearance_count, 0) AS appearance_count,
    ifnull(listed.list_rows, 0) AS list_rows,
    listed.capacity
FROM dim_stations AS used FULL JOIN listed_capacities AS listed USING (station_id)
