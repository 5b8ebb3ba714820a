SELECT zone_name, vehicle_type, CAST(count(*) AS BIGINT) AS readings, CAST(sum(is_occupied) AS BIGINT) AS occupied_events
FROM joined_facts WHERE vehicle_type IS NOT NULL GROUP BY 1, 2
