WITH ends AS (
    SELECT row_number() OVER () AS end_no, end_lat, end_lng
    FROM trips_enriched
    WHERE end_station_id IS NULL AND end_lat + end_lng IS NOT NULL
),
nearest AS (
    SELECT
        station_id,
        2 * 6371010 * asin(sqrt(
            sin(radians(lat - end_lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(end_lat)) * sin(radians(lng - end_lng) / 2) ** 2
        )) AS metres
    FROM ends
    JOIN station_info ON isfinite(lat + lng) AND capacity > 0 AND station_id[:2] NOT IN ('JC', 'HB')
    QUALIFY row_number() OVER (PARTITION BY end_no ORDER BY metres, station_id) = 1
)
SELECT
    station_id, count(*) AS dockless_ends, count(*) FILTER (metres <= 100) AS ends_within_100m,
    round(max(metres))::bigint AS max_distance_m
FROM nearest
GROUP BY station_id
