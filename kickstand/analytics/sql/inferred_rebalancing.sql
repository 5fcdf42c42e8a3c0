WITH spans AS (
    SELECT *, lead(bikes_available) OVER later - bikes_available AS change
    FROM stage_station_status
    WHERE station_id IN (SELECT station_id FROM dim_stations)
    WINDOW later AS (PARTITION BY station_id ORDER BY observed_at)
    QUALIFY valid_until IS NOT NULL
), explained AS (
    SELECT s.station_id, valid_until, change, ifnull(sum(delta), 0) AS flow
    FROM spans AS s LEFT JOIN station_visits AS v
        ON s.station_id = v.station_id AND observed_at < event_at AND event_at <= valid_until
    GROUP BY ALL
)
SELECT
    station_id, valid_until::date AS status_date,
    count() AS n_intervals,
    sum(change)::bigint AS stock_change,
    sum(flow)::bigint AS ride_flow,
    sum(greatest(change - flow, 0))::bigint AS bikes_added,
    sum(greatest(flow - change, 0))::bigint AS bikes_removed
FROM explained
GROUP BY ALL
