SELECT
    station_id, trip_date,
    count(*) FILTER (delta < 0) AS departures,
    count(*) FILTER (delta > 0) AS arrivals,
    sum(delta)::bigint AS net_flow
FROM station_visits
GROUP BY station_id, trip_date
