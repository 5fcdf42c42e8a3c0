SELECT
    ride_id, user_type, trip_date,
    if(delta < 0, started_at, ended_at) AS event_at,
    if(delta < 0, start_station_id, end_station_id) AS station_id,
    if(delta < 0, start_station_name, end_station_name) AS station_name,
    if(delta < 0, start_lat, end_lat) AS lat,
    if(delta < 0, start_lng, end_lng) AS lng,
    delta
FROM (SELECT *, unnest([-1, 1]) AS delta FROM trips_enriched)
WHERE station_id IS NOT NULL
