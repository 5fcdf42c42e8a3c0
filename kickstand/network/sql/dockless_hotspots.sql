WITH RECURSIVE dense AS (
    SELECT
        [floor(axis::text::decimal(30, 15) * 1000)::bigint FOR axis IN [end_lat, end_lng]]
            AS cell,
        count(*) AS n, sum(end_lat) AS lat_sum, sum(end_lng) AS lng_sum
    FROM trips_enriched
    WHERE end_station_id IS NULL AND end_lat + end_lng IS NOT NULL
    GROUP BY cell
    HAVING n >= 3
),
reached (cell, origin) AS (
    SELECT cell, cell FROM dense
    UNION
    SELECT dense.cell, origin
    FROM reached
    JOIN dense
        ON abs(dense.cell[1] - reached.cell[1]) <= 1 AND abs(dense.cell[2] - reached.cell[2]) <= 1
)
SELECT
    least_cell[1] AS cell_lat, least_cell[2] AS cell_lng, count(*) AS n_cells,
    sum(n)::bigint AS n_ends, sum(lat_sum) / sum(n) AS lat, sum(lng_sum) / sum(n) AS lng
FROM dense JOIN (SELECT cell, min(origin) AS least_cell FROM reached GROUP BY cell) USING (cell)
GROUP BY least_cell
