SELECT
    station_id, dayname(event_at) AS day_of_week, hour(event_at)::int AS event_hour, borough,
    count(*) FILTER (delta < 0) AS departures,
    count(*) FILTER (delta > 0) AS arrivals,
    sum(delta)::bigint AS net_flow
FROM station_visits LEFT JOIN station_borough USING (station_id)
GROUP BY ALL
