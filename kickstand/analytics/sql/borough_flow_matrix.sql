WITH points AS (
    SELECT start_lng AS x, start_lat AS y FROM trips_enriched
    UNION
    SELECT end_lng, end_lat FROM trips_enriched
),
holders AS (
    SELECT x, y, borough
    FROM points JOIN borough_edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY x, y, borough, polygon_no
    HAVING count(*) FILTER (
            (y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        ) % 2 = 1
        AND NOT bool_or(
            (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
        )
),
placed AS (SELECT x, y, min(borough) AS borough FROM holders GROUP BY x, y)
SELECT
    a.borough AS start_borough, b.borough AS end_borough,
    count(*) AS trip_count,
    count(*) FILTER (user_type = 'casual') AS casual_trips,
    avg(trip_duration_minutes) AS avg_duration_minutes
FROM trips_enriched
LEFT JOIN placed AS a ON a.x = start_lng AND a.y = start_lat
LEFT JOIN placed AS b ON b.x = end_lng AND b.y = end_lat
GROUP BY ALL
