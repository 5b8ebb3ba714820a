SELECT 'dim_zones.zone_name' AS column_name, 100 AS max_length, CAST(count(*) FILTER (WHERE length(zone_name) > 100) AS BIGINT) AS violations FROM dim_zones
UNION ALL SELECT 'dim_zones.parking_area', 100, CAST(count(*) FILTER (WHERE length(parking_area) > 100) AS BIGINT) FROM dim_zones
UNION ALL SELECT 'fact_occupancy.vehicle_type', 50, CAST(count(*) FILTER (WHERE length(vehicle_type) > 50) AS BIGINT) FROM fact_occupancy
UNION ALL SELECT 'fact_occupancy.occupancy_status', 20, CAST(count(*) FILTER (WHERE length(occupancy_status) > 20) AS BIGINT) FROM fact_occupancy
UNION ALL SELECT 'fact_occupancy.traffic_level', 20, CAST(count(*) FILTER (WHERE length(traffic_level) > 20) AS BIGINT) FROM fact_occupancy
UNION ALL SELECT 'dim_zones.load_timestamp', CAST(NULL AS INTEGER),
       CAST(count(*) FILTER (WHERE raw_load_timestamp IS NOT NULL AND load_timestamp IS NULL) AS BIGINT) FROM dim_zones
