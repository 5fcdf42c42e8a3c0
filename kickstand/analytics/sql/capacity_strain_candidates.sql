SELECT
    *,
    if(has_breach, row_number() OVER (
        PARTITION BY has_breach ORDER BY strain_rank, capacity, station_id
    ), NULL) AS review_order
FROM (
    SELECT
        station_id, capacity, avg_daily_station_activity, avg_daily_activity_per_dock,
        rank() OVER (ORDER BY total_station_activity DESC) AS volume_rank,
        rank() OVER (ORDER BY total_station_activity / capacity DESC) AS strain_rank,
        station_id IN (SELECT station_id FROM peak_day_breaches) AS has_breach
    FROM agg_station_demand
    WHERE capacity IS NOT NULL
)
