SELECT
    station_id,
    sum(if(hour(event_at) < 12, delta, 0))::bigint AS morning_net_flow,
    sum(if(hour(event_at) < 12, 0, delta))::bigint AS evening_net_flow,
    count(*) AS rush_activity,
    CASE sign(morning_net_flow) - sign(evening_net_flow)
        WHEN 2 THEN 'fills_then_drains' WHEN -2 THEN 'drains_then_fills' ELSE 'no_reversal'
    END AS pattern
FROM station_visits
WHERE isodow(event_at) <= 5 AND (hour(event_at) BETWEEN 7 AND 9 OR hour(event_at) BETWEEN 16 AND 18)
GROUP BY station_id
