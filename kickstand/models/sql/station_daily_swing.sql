SELECT station_id, event_date, max(bikes) - min(bikes) AS day_swing
FROM running_bike_counts
GROUP BY ALL
