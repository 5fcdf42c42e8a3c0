SELECT
    station_id, capacity, days_observed, avg_daily_swing_to_capacity_pct, avg_daily_net_flow_pct,
    rank() OVER (ORDER BY avg_daily_swing_to_capacity_pct DESC) AS swing_rank,
    station_id IN (SELECT station_id FROM imbalance_watchlist) AS on_watchlist
FROM agg_station_demand JOIN station_swing_stats USING (station_id)
WHERE avg_daily_swing_to_capacity_pct IS NOT NULL
