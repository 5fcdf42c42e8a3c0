SELECT DISTINCT ON (station_id)
    station_id, round(net_flow / n_days)::bigint AS amount, listed.lat, listed.lng
FROM agg_station_demand JOIN station_info AS listed USING (station_id)
WHERE isfinite(listed.lat + listed.lng)
ORDER BY station_id, listed.lat, listed.lng
