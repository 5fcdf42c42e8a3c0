WITH ends AS (
    SELECT start_lat AS lat, start_lng AS lng, -1 AS delta, false AS is_dockless FROM trips_enriched
    UNION ALL
    SELECT end_lat, end_lng, 1, end_station_id IS NULL FROM trips_enriched
)
SELECT
    floor(lat::text::decimal(30, 15) * 100)::bigint AS cell_lat,
    floor(lng::text::decimal(30, 15) * 100)::bigint AS cell_lng,
    count(*) FILTER (delta < 0) AS departures,
    count(*) FILTER (delta > 0) AS arrivals,
    sum(delta)::bigint AS net_flow,
    count(*) FILTER (is_dockless) AS dockless_arrivals
FROM ends
WHERE lat + lng IS NOT NULL
GROUP BY ALL
