-- A cast to a decimal drops the binary error of a quotient, so that halves round away from zero.
WITH flows AS (
    SELECT
        station_id,
        sum(departures + arrivals)::bigint AS total, sum(net_flow)::bigint AS net,
        max(net_flow) AS gain, min(net_flow) AS loss,
        (SELECT count(DISTINCT trip_date) FROM fct_trips) AS n_days
    FROM station_daily_net_flow
    GROUP BY station_id
)
SELECT
    station_id, station_name, lat, lng, capacity, borough,
    ifnull(COLUMNS('^(departures|arrivals)'), 0),
    total AS total_station_activity,
    net AS net_flow,
    round((total / capacity)::decimal(30, 10), 1)::double AS activity_per_dock,
    round((net / capacity)::decimal(30, 10), 1)::double AS net_flow_per_dock,
    n_days,
    round((total / n_days)::decimal(30, 10), 1)::double AS avg_daily_station_activity,
    round((net / n_days)::decimal(30, 10), 1)::double AS avg_daily_net_flow,
    round((total / capacity / n_days)::decimal(30, 10), 2)::double AS avg_daily_activity_per_dock,
    round((net / capacity / n_days)::decimal(30, 10), 2)::double AS avg_daily_net_flow_per_dock,
    round(100 * avg_daily_net_flow_per_dock) AS avg_daily_net_flow_pct,
    round((capacity / nullif(abs(avg_daily_net_flow), 0))::decimal(30, 10), 1)::double
        AS days_to_fill_or_drain,
    gain AS peak_daily_accumulation,
    loss AS peak_daily_drain,
    round((gain / capacity)::decimal(30, 10), 2)::double AS peak_daily_accumulation_per_dock,
    round((loss / capacity)::decimal(30, 10), 2)::double AS peak_daily_drain_per_dock,
    max_daily_swing,
    avg_daily_swing,
    round((100 * avg_daily_swing / capacity)::decimal(30, 10), 1)::double
        AS avg_daily_swing_to_capacity_pct
FROM dim_stations
JOIN flows USING (station_id)
LEFT JOIN station_borough USING (station_id)
LEFT JOIN station_departures USING (station_id)
LEFT JOIN station_arrivals USING (station_id)
LEFT JOIN station_swing_stats USING (station_id)
