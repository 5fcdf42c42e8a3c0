SELECT
    trip_date, start_station_id, end_station_id, count(*) AS trip_count,
    sum(date_sub('second', started_at, ended_at))::bigint AS total_seconds
FROM fct_trips
GROUP BY ALL
