SELECT
    'fct_trips' AS mart, count(*) AS row_count,
    ifnull(sum(date_sub('second', started_at, ended_at)), 0)::bigint AS check_total
FROM fct_trips
UNION ALL
SELECT 'dim_stations', count(*), ifnull(sum(appearance_count), 0)::bigint FROM dim_stations
UNION ALL
SELECT 'agg_station_demand', count(*), ifnull(sum(abs(net_flow)), 0)::bigint FROM agg_station_demand
UNION ALL
SELECT 'agg_demand_by_time', count(*), ifnull(sum(trip_count), 0)::bigint FROM agg_demand_by_time
UNION ALL
SELECT 'agg_routes', count(*), ifnull(sum(trip_count), 0)::bigint FROM agg_routes
UNION ALL
SELECT 'agg_daily_trips', count(*), ifnull(sum(trip_count), 0)::bigint FROM agg_daily_trips
