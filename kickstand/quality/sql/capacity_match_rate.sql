SELECT *, n_with_capacity / nullif(n_stations, 0) AS match_rate
FROM (
    SELECT 'before' AS stage, count(*) AS n_stations, count(capacity) AS n_with_capacity
    FROM (SELECT DISTINCT raw_station_id FROM resolved_ends)
    LEFT JOIN listed_capacities ON station_id = raw_station_id
    UNION ALL
    SELECT 'after', count(*), count(capacity) FROM dim_stations
)
