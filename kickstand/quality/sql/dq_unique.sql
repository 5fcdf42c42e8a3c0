WITH keys (model, column_name, frequencies) AS (
    SELECT 'stage_trips', 'ride_id', list(n)
    FROM (SELECT count(ride_id) AS n FROM stage_trips GROUP BY ride_id)
    UNION ALL
    SELECT 'stage_boroughs', 'borough', list(n)
    FROM (SELECT count(borough) AS n FROM stage_boroughs GROUP BY borough)
    UNION ALL
    SELECT 'station_id_mapping', 'station_id', list(n)
    FROM (SELECT count(station_id) AS n FROM station_id_mapping GROUP BY station_id)
    UNION ALL
    SELECT 'station_borough', 'station_id', list(n)
    FROM (SELECT count(station_id) AS n FROM station_borough GROUP BY station_id)
    UNION ALL
    SELECT 'station_swing_stats', 'station_id', list(n)
    FROM (SELECT count(station_id) AS n FROM station_swing_stats GROUP BY station_id)
    UNION ALL
    SELECT 'fct_trips', 'ride_id', list(n)
    FROM (SELECT count(ride_id) AS n FROM fct_trips GROUP BY ride_id)
    UNION ALL
    SELECT 'dim_stations', 'station_id', list(n)
    FROM (SELECT count(station_id) AS n FROM dim_stations GROUP BY station_id)
    UNION ALL
    SELECT 'agg_station_demand', 'station_id', list(n)
    FROM (SELECT count(station_id) AS n FROM agg_station_demand GROUP BY station_id)
    UNION ALL
    SELECT 'agg_daily_trips', 'trip_date', list(n)
    FROM (SELECT count(trip_date) AS n FROM agg_daily_trips GROUP BY trip_date)
)
SELECT
    model, column_name,
    ifnull(list_sum(frequencies), 0)::bigint AS n_checked,
    ifnull(len([n FOR n IN frequencies IF n > 1]), 0) AS n_violations,
    ifnull(list_sum([n - 1 FOR n IN frequencies IF n > 1]), 0)::bigint AS n_surplus_rows
FROM keys
