SELECT
    borough, count(*) AS n_stations, sum(capacity)::bigint AS docks,
    sum(COLUMNS(['departures', 'arrivals', 'net_flow']))::bigint,
    sum(total_station_activity) FILTER (capacity IS NOT NULL) / nullif(docks, 0)
        AS activity_per_dock,
    sum(departures) / nullif(sum(sum(departures)) OVER (), 0) AS departure_share
FROM agg_station_demand
GROUP BY borough
