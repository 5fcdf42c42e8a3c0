WITH models (model, n_checked, filled) AS (
    SELECT 'stage_trips', count(*), MAP {
        'ride_id': count(ride_id), 'user_type': count(user_type),
        'rideable_type': count(rideable_type), 'started_at': count(started_at),
        'ended_at': count(ended_at)
    } FROM stage_trips
    UNION ALL
    SELECT 'stage_boroughs', count(*), MAP {
        'borough': count(borough), 'county_geom': count(county_geom)
    } FROM stage_boroughs
    UNION ALL
    SELECT 'station_id_mapping', count(*), MAP {
        'station_id': count(station_id), 'station_name': count(station_name),
        'canonical_station_id': count(canonical_station_id)
    } FROM station_id_mapping
    UNION ALL
    SELECT 'station_daily_net_flow', count(*), MAP {
        'station_id': count(station_id), 'trip_date': count(trip_date),
        'net_flow': count(net_flow)
    } FROM station_daily_net_flow
    UNION ALL
    SELECT 'station_borough', count(*), MAP {
        'station_id': count(station_id), 'borough': count(borough)
    } FROM station_borough
    UNION ALL
    SELECT 'station_daily_swing', count(*), MAP {
        'station_id': count(station_id), 'event_date': count(event_date),
        'day_swing': count(day_swing)
    } FROM station_daily_swing
    UNION ALL
    SELECT 'station_swing_stats', count(*), MAP {
        'station_id': count(station_id), 'max_daily_swing': count(max_daily_swing),
        'avg_daily_swing': count(avg_daily_swing), 'days_observed': count(days_observed)
    } FROM station_swing_stats
    UNION ALL
    SELECT 'fct_trips', count(*), MAP {
        'ride_id': count(ride_id), 'user_type': count(user_type),
        'trip_duration_minutes': count(trip_duration_minutes)
    } FROM fct_trips
    UNION ALL
    SELECT 'dim_stations', count(*), MAP {
        'station_id': count(station_id), 'station_name': count(station_name)
    } FROM dim_stations
    UNION ALL
    SELECT 'agg_station_demand', count(*), MAP {
        'station_id': count(station_id), 'departures': count(departures),
        'arrivals': count(arrivals), 'total_station_activity': count(total_station_activity),
        'net_flow': count(net_flow), 'n_days': count(n_days),
        'avg_daily_station_activity': count(avg_daily_station_activity),
        'avg_daily_net_flow': count(avg_daily_net_flow)
    } FROM agg_station_demand
    UNION ALL
    SELECT 'agg_demand_by_time', count(*), MAP {
        'trip_count': count(trip_count), 'user_type': count(user_type)
    } FROM agg_demand_by_time
    UNION ALL
    SELECT 'agg_routes', count(*), MAP {
        'trip_count': count(trip_count), 'start_station_id': count(start_station_id),
        'end_station_id': count(end_station_id)
    } FROM agg_routes
    UNION ALL
    SELECT 'agg_daily_trips', count(*), MAP {
        'trip_date': count(trip_date), 'trip_count': count(trip_count)
    } FROM agg_daily_trips
)
SELECT
    model, unnest(map_keys(filled)) AS column_name, n_checked,
    n_checked - unnest(map_values(filled)) AS n_violations
FROM models
