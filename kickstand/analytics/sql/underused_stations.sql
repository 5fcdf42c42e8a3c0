SELECT
    station_id, listed.capacity,
    ifnull(used.total_station_activity, 0) AS total_station_activity,
    ifnull(used.max_daily_swing, 0) AS max_daily_swing,
    listed.capacity - ifnull(used.max_daily_swing, 0) AS spare_docks,
    spare_docks / listed.capacity AS spare_share,
    (
        SELECT max(event_date) FROM station_daily_swing AS swings
        WHERE swings.station_id = listed.station_id
    ) AS last_used_date
FROM listed_capacities AS listed LEFT JOIN agg_station_demand AS used USING (station_id)
WHERE station_id[:2] NOT IN ('JC', 'HB') AND spare_docks > 0
