SELECT station_id, count(*) AS list_rows, max(capacity) AS capacity
FROM stage_station_info
WHERE station_id IS NOT NULL
GROUP BY station_id
