WITH ids AS (
    SELECT
        station_id, station_name, count(*) AS n_trip_rows, avg(lat) AS lat, avg(lng) AS lng,
        coalesce(station_id IN (SELECT station_id FROM station_info), false) AS has_capacity_match
    FROM staged_ends
    WHERE station_id IS NOT NULL AND station_name IS NOT NULL
    GROUP BY station_id, station_name
),
best_namesake AS (
    SELECT
        own.*,
        CASE WHEN count(*) FILTER (other.has_capacity_match) OVER namesakes > 1
            THEN own.station_id ELSE other.station_id END AS candidate_canonical_id,
        2 * 6371010 * asin(sqrt(
            sin(radians(other.lat - own.lat) / 2) ** 2
            + cos(radians(own.lat)) * cos(radians(other.lat))
            * sin(radians(other.lng - own.lng) / 2) ** 2
        )) AS metres
    FROM ids AS own JOIN ids AS other ON own.station_name = other.station_name
    WINDOW namesakes AS (PARTITION BY own.station_id, own.station_name)
    QUALIFY row_number() OVER (
        namesakes ORDER BY other.has_capacity_match DESC, other.n_trip_rows DESC, other.station_id
    ) = 1
)
SELECT
    station_id, station_name, n_trip_rows, has_capacity_match, candidate_canonical_id,
    if(metres <= 100, candidate_canonical_id, station_id) AS canonical_station_id
FROM best_namesake
