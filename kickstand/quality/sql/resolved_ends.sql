SELECT side, station_id AS raw_station_id, ifnull(canonical_id, station_id) AS station_id
FROM staged_ends LEFT JOIN canonical_ids USING (station_id)
WHERE floor(trip_duration_minutes) BETWEEN 1 AND 119 AND raw_station_id[:2] NOT IN ('JC', 'HB')
