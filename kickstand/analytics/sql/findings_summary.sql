SELECT
    (SELECT count(*) FROM trips_raw) AS raw_trips,
    (SELECT count(*) FROM fct_trips) AS valid_trips,
    (
        SELECT count(DISTINCT station_id) FROM station_id_mapping
        WHERE canonical_station_id != station_id
    ) AS ids_merged,
    count(*) AS n_stations,
    count(capacity) AS n_with_capacity,
    (SELECT count(*) FROM imbalance_watchlist) AS n_watchlist,
    (SELECT count(*) FROM peak_day_breaches) AS n_breached,
    (SELECT count(*) FROM peak_day_breaches) / nullif(count(capacity), 0) AS breach_share,
    min(avg_daily_net_flow_pct) AS worst_drain_pct,
    max(avg_daily_net_flow_pct) AS worst_fill_pct
FROM agg_station_demand
