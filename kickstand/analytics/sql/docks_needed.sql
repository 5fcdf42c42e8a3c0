SELECT
    station_id, capacity,
    count(*) AS days_observed,
    count(*) FILTER (day_swing > capacity) AS days_over,
    list(day_swing ORDER BY day_swing)[(95 * count(*) + 99) // 100] AS p95_swing,
    greatest(p95_swing - capacity, 0) AS extra_docks_p95,
    max(day_swing) - capacity AS extra_docks_all
FROM station_daily_swing JOIN dim_stations USING (station_id)
GROUP BY station_id, capacity
HAVING days_over > 0
