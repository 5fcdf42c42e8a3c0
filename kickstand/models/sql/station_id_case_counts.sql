WITH cases AS (
    SELECT
        *,
        count(*) FILTER (has_capacity_match) OVER namesakes AS n_listed,
        canonical_station_id = candidate_canonical_id AS is_near,
        CASE
            WHEN count(*) OVER namesakes = 1 THEN if(has_capacity_match, 1, 2)
            WHEN n_listed = 1 THEN if(is_near, 3, 4)
            WHEN n_listed = 0 THEN if(is_near, 5, 6)
            ELSE 7
        END AS case_no
    FROM station_id_mapping
    WINDOW namesakes AS (PARTITION BY station_name)
)
SELECT
    case_no::int AS case_no,
    count(station_id) AS n_ids,
    count(*) FILTER (canonical_station_id != station_id) AS n_merged,
    coalesce(sum(n_trip_rows), 0)::bigint AS n_trip_rows
FROM generate_series(1, 7) AS numbers (case_no) LEFT JOIN cases USING (case_no)
GROUP BY case_no
