WITH times AS (
    SELECT
        source_file,
        try_cast(regexp_extract(
            COLUMNS(['started_at', 'ended_at']),
            '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$'
        ) AS timestamp)
    FROM trips_raw
),
files AS (
    SELECT
        source_file AS file_name,
        count(*) AS n_rows,
        count(*) FILTER (date_sub('second', started_at, ended_at) BETWEEN 60 AND 7199) AS n_valid
    FROM times
    GROUP BY source_file
)
SELECT
    file_name, stated_rows,
    ifnull(n_rows, 0) AS loaded_rows,
    ifnull(n_valid, 0) AS valid_trips,
    loaded_rows - valid_trips AS excluded_trips,
    loaded_rows - stated_rows AS difference,
    CASE
        WHEN published_at IS NULL THEN 'unlisted'
        WHEN n_rows IS NULL THEN 'not_loaded'
        ELSE ifnull(['short', 'ok', 'over'][sign(difference) + 2], 'unstated')
    END AS status
FROM files FULL JOIN trip_manifest USING (file_name)
