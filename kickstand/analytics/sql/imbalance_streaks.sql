WITH flagged AS (
    SELECT
        station_id, trip_date, net_flow, if(net_flow > 0, 'fill', 'drain') AS direction,
        lag(trip_date) OVER (PARTITION BY station_id, direction ORDER BY trip_date)
            IS DISTINCT FROM trip_date - 1 AS opens
    FROM station_daily_net_flow JOIN dim_stations USING (station_id)
    WHERE capacity > 0 AND 10 * abs(net_flow) >= capacity
),
dated AS (
    SELECT
        *,
        max(trip_date) FILTER (opens) OVER (PARTITION BY station_id ORDER BY trip_date)
            AS first_date
    FROM flagged
)
SELECT
    station_id, first_date, max(trip_date) AS last_date, direction,
    count(*) AS n_days, sum(net_flow)::bigint AS net_flow
FROM dated
GROUP BY station_id, first_date, direction
HAVING n_days >= 3
