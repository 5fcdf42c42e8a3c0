SELECT
    'net_flow_arithmetic' AS check_name, count(*) AS n_checked,
    count(*) FILTER (departures + net_flow IS DISTINCT FROM arrivals) AS n_violations
FROM agg_station_demand
UNION ALL
SELECT 'capacity_null_parity', count(*),
    count(*) FILTER (list_count([capacity, activity_per_dock, net_flow_per_dock]) IN (1, 2))
FROM agg_station_demand
UNION ALL
SELECT 'duration_bounds', count(*),
    count(*) FILTER (floor(trip_duration_minutes) NOT BETWEEN 1 AND 119)
FROM fct_trips
UNION ALL
SELECT 'out_of_scope', count(*),
    count(*) FILTER (list_has_any([start_station_id[:2], end_station_id[:2]], ['JC', 'HB']))
FROM fct_trips
UNION ALL
SELECT 'daily_grain', ifnull(sum(n), 0)::bigint, count(*) FILTER (n > 1)
FROM (SELECT count(*) AS n FROM station_daily_net_flow GROUP BY station_id, trip_date)
