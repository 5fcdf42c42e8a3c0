WITH ranges AS (
    SELECT *, max(bikes) OVER so_far - min(bikes) OVER so_far AS swing
    FROM running_bike_counts
    WINDOW so_far AS (PARTITION BY station_id, event_date ORDER BY event_no)
)
SELECT
    station_id, event_date, min(event_at) AS alert_at,
    if(arg_min(delta, event_no) > 0, 'fill', 'drain') AS direction,
    capacity, max(swing) AS day_swing
FROM ranges JOIN dim_stations USING (station_id)
WHERE swing > capacity
GROUP BY station_id, event_date, capacity
