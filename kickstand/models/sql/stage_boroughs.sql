WITH figures AS (
    SELECT
        borough,
        count(DISTINCT polygon_no) AS n_polygons,
        count(DISTINCT (polygon_no, ring_no)) FILTER (ring_no > 1) AS n_holes,
        count(*) AS n_edges,
        min(x1) AS min_lng, min(y1) AS min_lat, max(x1) AS max_lng, max(y1) AS max_lat
    FROM borough_edges
    GROUP BY borough
)
SELECT * FROM borough_boundaries LEFT JOIN figures USING (borough)
