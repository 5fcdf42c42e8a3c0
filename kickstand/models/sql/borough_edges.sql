WITH polygon_lists AS (
    SELECT borough, regexp_split_to_array(county_geom, '\)\s*\)\s*,') AS polygons
    FROM borough_boundaries
),
ring_lists AS (
    SELECT
        borough,
        generate_subscripts(polygons, 1) AS polygon_no,
        regexp_split_to_array(unnest(polygons), '\)\s*,') AS rings
    FROM polygon_lists
),
point_lists AS (
    SELECT
        borough, polygon_no,
        generate_subscripts(rings, 1) AS ring_no,
        regexp_extract_all(unnest(rings), '[-\d.]+\s+[-\d.]+') AS points
    FROM ring_lists
),
vertices AS (
    SELECT
        borough, polygon_no, ring_no,
        generate_subscripts(points, 1) AS point_no,
        regexp_split_to_array(unnest(points), '\s+')::double[] AS xy
    FROM point_lists
)
SELECT
    borough, polygon_no, ring_no,
    xy[1] AS x1, xy[2] AS y1, lead(xy[1]) OVER ring AS x2, lead(xy[2]) OVER ring AS y2
FROM vertices
WINDOW ring AS (PARTITION BY borough, polygon_no, ring_no ORDER BY point_no)
QUALIFY x2 IS NOT NULL
