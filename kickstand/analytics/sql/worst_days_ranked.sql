SELECT
    station_id,
    dates[1] AS worst_date, flows[1] AS worst_net_flow,
    dates[2] AS second_date, flows[2] AS second_net_flow,
    abs(flows[1] / nullif(flows[2], 0)) AS dominance
FROM (
    SELECT
        station_id,
        list(trip_date ORDER BY abs(net_flow) DESC, trip_date) AS dates,
        list(net_flow ORDER BY abs(net_flow) DESC, trip_date) AS flows
    FROM station_daily_net_flow
    GROUP BY station_id
)
