SELECT
    station_id,
    count(*) AS departures,
    count(DISTINCT ride_id) FILTER (user_type = 'member') AS departures_member,
    count(DISTINCT ride_id) FILTER (user_type = 'casual') AS departures_casual
FROM station_visits
WHERE delta = -1
GROUP BY station_id
