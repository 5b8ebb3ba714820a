SELECT f.zone_id, CAST(count(*) AS BIGINT) AS facts
FROM fact_occupancy f
WHERE f.zone_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_zones d WHERE d.zone_id = f.zone_id)
GROUP BY f.zone_id
