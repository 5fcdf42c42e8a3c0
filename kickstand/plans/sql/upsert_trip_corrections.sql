-- Null stands as empty text here, which also sorts lowest.
WITH versions AS (
    SELECT
        ride_id, loaded_at, source_file,
        [ifnull(field, '') FOR field IN [
            rideable_type, started_at, ended_at, start_station_name, start_station_id,
            end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual
        ]] AS fields
    FROM (FROM trips_raw UNION ALL BY NAME FROM load_trip_files)
    WHERE ride_id != ''
),
rides AS (
    SELECT
        ride_id,
        last(fields ORDER BY loaded_at, fields) FILTER (loaded_at IS NOT NULL) AS kept,
        last(fields ORDER BY source_file, fields) FILTER (loaded_at IS NULL) AS incoming
    FROM versions
    GROUP BY ride_id
)
SELECT
    ride_id, field[1] AS rideable_type, field[2] AS started_at, field[3] AS ended_at,
    field[4] AS start_station_name, field[5] AS start_station_id,
    field[6] AS end_station_name, field[7] AS end_station_id,
    field[8] AS start_lat, field[9] AS start_lng, field[10] AS end_lat, field[11] AS end_lng,
    field[12] AS member_casual,
    CASE WHEN kept IS NULL THEN 'inserted' WHEN incoming != kept THEN 'updated' ELSE 'unchanged' END
        AS outcome
FROM (SELECT *, [nullif(text, '') FOR text IN ifnull(incoming, kept)] AS field FROM rides)
