SELECT
    measure,
    (row_number() OVER (PARTITION BY measure ORDER BY volume DESC, station_id))::int
        AS station_rank,
    station_id, station_name, volume
FROM agg_station_demand
UNPIVOT (volume FOR measure IN (departures, arrivals, total_station_activity))
QUALIFY station_rank <= 10
