SELECT station_id, station_name, nullif(capacity, 0) AS capacity, lat, lng
FROM station_info
