SELECT
    raw_station_id, station_id,
    count(*) AS raw_activity,
    sum(if(side = 'end', 1, -1))::bigint AS raw_net_flow,
    (sum(raw_net_flow) OVER station)::bigint AS merged_net_flow
FROM resolved_ends
GROUP BY raw_station_id, station_id
WINDOW station AS (PARTITION BY station_id)
QUALIFY bool_or(raw_station_id != station_id) OVER station
