WITH counts AS (
    SELECT
        count() AS trips,
        count() FILTER (user_type = 'member') AS members,
        count() FILTER (NOT is_weekend AND trip_hour BETWEEN 7 AND 9) AS morning,
        count() FILTER (NOT is_weekend AND trip_hour BETWEEN 10 AND 15) AS midday,
        count() FILTER (NOT is_weekend AND trip_hour BETWEEN 16 AND 18) AS evening
    FROM fct_trips
), lines(check_name, trip_count, base_count, observed, threshold) AS (
    SELECT 'member_share', members, trips, members / nullif(trips, 0), 0.5::double FROM counts
    UNION ALL
    SELECT 'morning_peak', morning, midday, (morning / 3) / (nullif(midday, 0) / 6), 1 FROM counts
    UNION ALL
    SELECT 'evening_peak', evening, midday, (evening / 3) / (nullif(midday, 0) / 6), 1 FROM counts
)
SELECT *, ifnull(observed > threshold, false) AS passed FROM lines
