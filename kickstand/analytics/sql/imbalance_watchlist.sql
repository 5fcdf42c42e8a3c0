SELECT
    station_id, station_name, if(avg_daily_net_flow_pct > 0, 'fill', 'drain') AS direction,
    capacity, avg_daily_net_flow, avg_daily_net_flow_pct, days_to_fill_or_drain
FROM agg_station_demand
WHERE abs(avg_daily_net_flow_pct) >= 10
