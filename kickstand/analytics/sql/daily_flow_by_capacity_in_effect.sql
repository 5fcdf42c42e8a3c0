SELECT
    flow.station_id, trip_date, net_flow,
    max(period.capacity) AS capacity_then,
    station.capacity AS capacity_now,
    abs(net_flow) > capacity_then AS breach_then,
    abs(net_flow) > station.capacity AS breach_now
FROM station_daily_net_flow AS flow
JOIN dim_stations AS station ON station.station_id = flow.station_id
LEFT JOIN station_capacity_history AS period
    ON period.station_id = flow.station_id
    AND valid_from <= trip_date AND ifnull(valid_to, 'infinity') > trip_date
GROUP BY flow.station_id, trip_date, net_flow, station.capacity
