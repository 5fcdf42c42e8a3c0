SELECT
    start_station_id, a.station_name AS start_station_name, a.lat AS start_lat, a.lng AS start_lng,
    end_station_id, b.station_name AS end_station_name, b.lat AS end_lat, b.lng AS end_lng,
    count() AS trip_count,
    round(favg(trip_duration_minutes)::decimal(30, 10), 2)::double AS avg_duration_minutes,
    round(favg(trip_distance_km), 2) AS avg_distance_km
FROM fct_trips
JOIN dim_stations AS a ON a.station_id = start_station_id
JOIN dim_stations AS b ON b.station_id = end_station_id
GROUP BY ALL
