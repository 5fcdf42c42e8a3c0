SELECT
    station_id,
    count(*) AS arrivals,
    count(DISTINCT ride_id) FILTER (user_type = 'member') AS arrivals_member,
    count(DISTINCT ride_id) FILTER (user_type = 'casual') AS arrivals_casual
FROM station_visits
WHERE delta = 1
GROUP BY station_id
