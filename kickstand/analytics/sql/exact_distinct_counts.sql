SELECT
    period, period_start, count(*) AS trip_count,
    count(DISTINCT ride_id) AS distinct_rides,
    count(DISTINCT (start_station_id, end_station_id)) FILTER (is_round_trip IS NOT NULL)
        AS distinct_routes
FROM (
    SELECT
        *,
        unnest(['day', 'month', 'all']) AS period,
        unnest([trip_date, date_trunc('month', trip_date)::date, NULL]) AS period_start
    FROM fct_trips
)
GROUP BY period, period_start
