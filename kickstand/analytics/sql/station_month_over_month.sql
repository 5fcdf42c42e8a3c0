WITH months AS (
    SELECT
        station_id, date_trunc('month', trip_date)::date AS month_start,
        sum(departures + arrivals)::bigint AS activity, sum(net_flow)::bigint AS net_flow
    FROM station_daily_net_flow
    GROUP BY ALL
),
loaded AS (
    SELECT date_trunc('month', trip_date)::date AS month_start, count(DISTINCT trip_date) AS n_days
    FROM fct_trips
    GROUP BY ALL
),
rates AS (
    SELECT *, activity / n_days AS avg_daily_activity FROM months JOIN loaded USING (month_start)
)
SELECT this.*, this.avg_daily_activity / previous.avg_daily_activity AS growth_ratio
FROM rates AS this
LEFT JOIN rates AS previous
    ON previous.station_id = this.station_id
    AND previous.month_start + INTERVAL 1 MONTH = this.month_start
