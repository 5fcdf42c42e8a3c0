WITH tested (model, column_name, n_checked, strays) AS (
    SELECT 'stage_trips', 'user_type', count(user_type),
        list(user_type) FILTER (user_type NOT IN ('member', 'casual'))
    FROM stage_trips
    UNION ALL
    SELECT 'stage_trips', 'rideable_type', count(rideable_type),
        list(rideable_type) FILTER (rideable_type NOT IN ('classic_bike', 'electric_bike'))
    FROM stage_trips
    UNION ALL
    SELECT 'fct_trips', 'user_type', count(user_type),
        list(user_type) FILTER (user_type NOT IN ('member', 'casual'))
    FROM fct_trips
)
SELECT
    model, column_name, n_checked,
    ifnull(len(list_distinct(strays)), 0) AS n_violations,
    ifnull(len(strays), 0) AS n_bad_rows
FROM tested
