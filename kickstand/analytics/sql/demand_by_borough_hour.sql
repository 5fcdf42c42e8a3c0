SELECT
    borough, day_of_week, event_hour,
    sum(COLUMNS(['departures', 'arrivals', 'net_flow']))::bigint,
    sum(greatest(net_flow, 0))::bigint AS station_surplus
FROM demand_by_station_hour
GROUP BY borough, day_of_week, event_hour
