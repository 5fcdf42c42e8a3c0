SELECT pull_id, area_id, fetched_at, stations
FROM (
    SELECT
        *,
        json_transform(
            try_cast(body AS json) -> '$.data.stations',
            '[{"short_name": "text", "name": "text", "capacity": "int",
               "lat": "double", "lon": "double"}]'
        ) AS stations
    FROM station_feed
)
WHERE http_status = 200 AND len(stations) > 0
QUALIFY pull_id = max(pull_id) OVER (PARTITION BY area_id, fetched_at)
