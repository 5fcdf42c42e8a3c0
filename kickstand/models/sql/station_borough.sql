WITH points AS (
    SELECT station_id, avg(lng) AS x, avg(lat) AS y
    FROM (SELECT DISTINCT station_id, lat, lng FROM station_visits WHERE lat + lng IS NOT NULL)
    GROUP BY station_id
),
holders AS (
    SELECT station_id, borough
    FROM points JOIN borough_edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY station_id, borough, polygon_no
    HAVING count(*) FILTER (
            (y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        ) % 2 = 1
        AND NOT bool_or(
            (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
        )
)
SELECT station_id, min(borough) AS borough
FROM points LEFT JOIN holders USING (station_id)
GROUP BY station_id
