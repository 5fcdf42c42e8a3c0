SELECT
    station_id, max(station_name) AS station_name, favg(lat) AS lat, favg(lng) AS lng,
    count(*) AS appearance_count, capacity
FROM station_visits LEFT JOIN listed_capacities USING (station_id)
GROUP BY station_id, capacity
