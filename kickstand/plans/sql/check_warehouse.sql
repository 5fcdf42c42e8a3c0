WITH tests (test_kind, test_name, n_violations) AS (
    SELECT 'unique', model || '.' || column_name, n_violations FROM dq_unique
    UNION ALL
    SELECT 'not_null', model || '.' || column_name, n_violations FROM dq_not_null
    UNION ALL
    SELECT 'accepted_values', model || '.' || column_name, n_violations FROM dq_accepted_values
    UNION ALL
    SELECT 'relationships', model || '.' || column_name, n_violations FROM dq_relationships
    UNION ALL
    SELECT 'assertion', check_name, n_violations FROM dq_mart_assertions
    UNION ALL
    SELECT 'assertion', 'conservation_by_bike_type', count(*) FILTER (NOT passed)
    FROM dq_conservation_by_bike_type
)
SELECT *, n_violations = 0 AS passed FROM tests
