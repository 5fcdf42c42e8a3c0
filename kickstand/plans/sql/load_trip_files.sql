WITH records AS (
    SELECT
        file_name,
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS pieces,
        [nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS field
    FROM trip_csv_lines
    WHERE line_no != 1 AND len(pieces) = 13 AND array_to_string(pieces, ',') = line_text
)
SELECT
    field[1] AS ride_id, field[2] AS rideable_type, field[3] AS started_at, field[4] AS ended_at,
    field[5] AS start_station_name, field[6] AS start_station_id,
    field[7] AS end_station_name, field[8] AS end_station_id,
    field[9] AS start_lat, field[10] AS start_lng, field[11] AS end_lat, field[12] AS end_lng,
    field[13] AS member_casual, file_name AS source_file
FROM records
WHERE field[1] IS DISTINCT FROM 'ride_id'
