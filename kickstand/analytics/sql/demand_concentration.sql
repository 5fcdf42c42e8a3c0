SELECT
    decile, count(*) AS n_stations,
    sum(total_station_activity)::bigint AS activity,
    ifnull(sum(capacity), 0)::bigint AS docks,
    activity / sum(activity) OVER () AS activity_share,
    docks / nullif(sum(docks) OVER (), 0) AS dock_share
FROM (
    SELECT
        *,
        row_number() OVER (ORDER BY total_station_activity DESC, station_id) - 1 AS n_ahead,
        (n_ahead * 10 // count(*) OVER () + 1)::int AS decile
    FROM agg_station_demand
)
GROUP BY decile
