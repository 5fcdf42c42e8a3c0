SELECT user_type, count(*) AS trip_count, count(*) / sum(count(*)) OVER () AS trip_share
FROM fct_trips
GROUP BY user_type
