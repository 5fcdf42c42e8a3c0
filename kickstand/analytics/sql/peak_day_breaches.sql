SELECT
    station_id, station_name, capacity,
    count(*) FILTER (net_flow > 0) AS fill_days,
    count(*) FILTER (net_flow < 0) AS drain_days,
    first(trip_date ORDER BY abs(net_flow) DESC, trip_date) AS worst_date,
    first(net_flow ORDER BY abs(net_flow) DESC, trip_date) AS worst_net_flow,
    max(abs(net_flow)) / capacity AS capacity_multiple
FROM station_daily_net_flow JOIN dim_stations USING (station_id)
WHERE abs(net_flow) > capacity
GROUP BY station_id, station_name, capacity
