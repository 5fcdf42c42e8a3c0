SELECT
    station_id, station_name, total_station_activity,
    departures_casual + arrivals_casual AS casual_activity,
    casual_activity / total_station_activity AS casual_share,
    casual_share * sum(total_station_activity) OVER () / nullif(sum(casual_activity) OVER (), 0)
        AS casual_index,
    row_number() OVER (ORDER BY casual_share DESC, total_station_activity DESC, station_id)
        AS share_rank
FROM agg_station_demand
