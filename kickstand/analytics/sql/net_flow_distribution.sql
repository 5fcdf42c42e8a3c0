SELECT
    count(pct) AS n_stations, avg(pct) AS mean_pct, stddev_samp(pct) AS stddev_pct,
    quantile_cont(pct, 0.05) AS p05_pct, median(pct) AS median_pct,
    quantile_cont(pct, 0.95) AS p95_pct
FROM (SELECT avg_daily_net_flow_pct AS pct FROM agg_station_demand)
