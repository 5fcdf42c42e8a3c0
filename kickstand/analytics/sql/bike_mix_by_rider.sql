SELECT
    user_type,
    count(*) FILTER (rideable_type = 'classic_bike') AS classic_trips,
    count(*) FILTER (rideable_type = 'electric_bike') AS electric_trips,
    count(*) - classic_trips - electric_trips AS other_trips,
    electric_trips / count(*) AS electric_share
FROM fct_trips
GROUP BY user_type
