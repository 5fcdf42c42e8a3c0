SELECT
    ride_id,
    count(*) AS n_rows,
    count(DISTINCT [ifnull(field, '') FOR field IN [
        rideable_type, started_at, ended_at, start_station_name, start_station_id,
        end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
    ]]) AS n_versions,
    count(DISTINCT source_file) AS n_files,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM trips_raw
WHERE ride_id != ''
GROUP BY ride_id
HAVING n_rows > 1
