-- Tries every possible stock on every day.
WITH trials AS (
    SELECT
        station_id, isodow(event_date) >= 6 AS is_weekend, capacity, stock,
        bool_and(stock + bikes BETWEEN 0 AND capacity) AS is_served
    FROM running_bike_counts
    JOIN (SELECT *, unnest(generate_series(0, capacity)) AS stock FROM dim_stations)
        USING (station_id)
    GROUP BY station_id, event_date, capacity, stock
),
stocks AS (
    SELECT * EXCLUDE (is_served), count(*) AS n_days, count(*) FILTER (is_served) AS n_served
    FROM trials
    GROUP BY ALL
)
SELECT
    station_id, is_weekend, capacity,
    max(n_days) AS days_observed,
    first(stock ORDER BY n_served DESC, stock) FILTER (n_served > 0) AS opening_bikes,
    max(n_served) AS days_served,
    max(n_served) FILTER (stock = capacity // 2) AS days_served_half_full
FROM stocks
GROUP BY station_id, is_weekend, capacity
