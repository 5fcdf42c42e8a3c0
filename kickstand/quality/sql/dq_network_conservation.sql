SELECT
    (SELECT count(*) FROM fct_trips) AS n_trips,
    sums.*,
    (SELECT count(*) FROM fct_trips WHERE start_station_id IS NULL) AS unknown_starts,
    (SELECT count(*) FROM fct_trips WHERE end_station_id IS NULL) AS unknown_ends,
    abs(net_flow) / nullif(departures, 0) AS imbalance_rate,
    net_flow = (SELECT count(end_station_id) - count(start_station_id) FROM fct_trips)
        AS is_explained
FROM (
    SELECT ifnull(sum(COLUMNS(['departures', 'arrivals', 'net_flow'])), 0)::bigint
    FROM agg_station_demand
) AS sums
