SELECT 'dim_zones.zone_id' AS column_name, CAST(count(*) FILTER (WHERE zone_id IS NULL) AS BIGINT) AS nulls FROM dim_zones
UNION ALL SELECT 'dim_zones.zone_name', CAST(count(*) FILTER (WHERE zone_name IS NULL) AS BIGINT) FROM dim_zones
UNION ALL SELECT 'dim_zones.total_capacity', CAST(count(*) FILTER (WHERE total_capacity IS NULL) AS BIGINT) FROM dim_zones
UNION ALL SELECT 'fact_occupancy.id', CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM fact_occupancy
UNION ALL SELECT 'fact_occupancy.event_timestamp', CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) FROM fact_occupancy
UNION ALL SELECT 'fact_occupancy.spot_id', CAST(count(*) FILTER (WHERE spot_id IS NULL) AS BIGINT) FROM fact_occupancy
