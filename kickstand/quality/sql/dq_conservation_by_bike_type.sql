SELECT
    rideable_type,
    count(start_station_id) AS departures,
    count(end_station_id) AS arrivals,
    abs(arrivals - departures) / departures AS net_flow_rate,
    (MAP {'classic_bike': 0.001, 'electric_bike': 0.01})[rideable_type]::double AS max_rate,
    ifnull(net_flow_rate <= max_rate, true) AS passed
FROM fct_trips
WHERE rideable_type IS NOT NULL
GROUP BY rideable_type
HAVING least(departures, arrivals) > 0
