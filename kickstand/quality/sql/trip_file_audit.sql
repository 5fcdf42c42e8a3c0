SELECT
    file_name, count(*) AS n_lines,
    (SELECT count(*) FROM load_trip_files WHERE source_file = file_name) AS loaded_lines,
    count(*) FILTER (
        line_no = 1 OR line_text = '' OR split_part(line_text, ',', 1) IN ('ride_id', '"ride_id"')
    ) AS skipped_lines,
    n_lines - skipped_lines - (SELECT count(*) FROM load_trip_files WHERE source_file = file_name)
        AS rejected_lines
FROM trip_csv_lines
GROUP BY file_name
