SELECT
    station_id,
    max(day_swing) AS max_daily_swing,
    sum(day_swing) / count(*) AS avg_daily_swing,
    count(*) AS days_observed
FROM station_daily_swing
GROUP BY ALL
