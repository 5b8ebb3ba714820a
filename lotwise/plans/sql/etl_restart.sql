SELECT 'dim_zones' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_zones
UNION ALL SELECT 'fact_occupancy', CAST(count(*) AS BIGINT) FROM fact_occupancy
