SELECT
    station_id,
    first(canonical_station_id ORDER BY n_trip_rows DESC, station_name) AS canonical_id
FROM station_id_mapping
GROUP BY station_id
