SELECT
    if(avg_daily_net_flow_pct > 0, 'fill', 'drain') AS direction,
    (row_number() OVER (
        PARTITION BY direction ORDER BY abs(avg_daily_net_flow_pct) DESC, station_id
    ))::int AS station_rank,
    station_id, station_name, capacity, avg_daily_net_flow, avg_daily_net_flow_pct
FROM agg_station_demand
WHERE avg_daily_net_flow_pct != 0
QUALIFY station_rank <= 10
