SELECT
    user_type,
    count(*) FILTER (is_weekend) AS weekend_trips,
    count(*) FILTER (NOT is_weekend) AS weekday_trips,
    weekend_trips / nullif(weekday_trips, 0) AS weekend_ratio,
    weekend_ratio * (
        SELECT count(DISTINCT trip_date) FILTER (NOT is_weekend)
            / nullif(count(DISTINCT trip_date) FILTER (is_weekend), 0)
        FROM fct_trips
    ) AS per_day_ratio
FROM fct_trips
GROUP BY user_type
