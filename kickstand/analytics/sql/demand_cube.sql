SELECT
    grouping(borough, user_type, rideable_type, is_weekend)::int AS rolled_up,
    borough, user_type, rideable_type, is_weekend,
    count(*) AS trip_count,
    count(DISTINCT start_station_id) AS n_start_stations,
    avg(trip_duration_minutes) AS avg_duration_minutes
FROM fct_trips LEFT JOIN station_borough ON station_id = start_station_id
GROUP BY CUBE (borough, user_type, rideable_type, is_weekend)
HAVING trip_count > 0
