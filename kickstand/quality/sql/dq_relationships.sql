SELECT
    'fct_trips' AS model, 'start_station_id' AS column_name, count(start_station_id) AS n_checked,
    count(start_station_id) - count(station_id) AS n_violations
FROM fct_trips LEFT JOIN dim_stations ON station_id = start_station_id
UNION ALL
SELECT
    'fct_trips', 'end_station_id', count(end_station_id), count(end_station_id) - count(station_id)
FROM fct_trips LEFT JOIN dim_stations ON station_id = end_station_id
