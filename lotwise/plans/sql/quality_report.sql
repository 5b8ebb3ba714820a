WITH counts AS (
    SELECT 'null_zone_id' AS check_name, (SELECT count(*) FROM fact_occupancy WHERE zone_id IS NULL) AS violations, true AS advisory
    UNION ALL SELECT 'duplicate_readings',
        (SELECT count(*) FROM fact_occupancy) - (SELECT count(*) FROM (SELECT DISTINCT event_timestamp, spot_id FROM fact_occupancy)), true
    UNION ALL SELECT 'invalid_status',
        (SELECT count(*) FROM fact_occupancy WHERE occupancy_status IS NULL OR occupancy_status NOT IN ('Occupied', 'Vacant')), true
    UNION ALL SELECT 'dup_zone_id', (SELECT count(*) FROM dim_zones) - (SELECT count(*) FROM (SELECT DISTINCT zone_id FROM dim_zones)), false
    UNION ALL SELECT 'dup_zone_name', (SELECT count(*) FROM dim_zones) - (SELECT count(*) FROM (SELECT DISTINCT zone_name FROM dim_zones)), false
    UNION ALL SELECT 'dup_fact_id', (SELECT count(*) FROM fact_occupancy) - (SELECT count(*) FROM (SELECT DISTINCT id FROM fact_occupancy)), false
    UNION ALL SELECT 'null_required',
        (SELECT count(*) FILTER (WHERE zone_id IS NULL) + count(*) FILTER (WHERE zone_name IS NULL) + count(*) FILTER (WHERE total_capacity IS NULL) FROM dim_zones)
        + (SELECT count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE event_timestamp IS NULL) + count(*) FILTER (WHERE spot_id IS NULL) FROM fact_occupancy), false
    UNION ALL SELECT 'orphan_zone_id',
        (SELECT count(*) FROM fact_occupancy f WHERE f.zone_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_zones d WHERE d.zone_id = f.zone_id)), false
    UNION ALL SELECT 'too_long',
        (SELECT count(*) FILTER (WHERE length(zone_name) > 100) + count(*) FILTER (WHERE length(parking_area) > 100) FROM dim_zones)
        + (SELECT count(*) FILTER (WHERE length(vehicle_type) > 50) + count(*) FILTER (WHERE length(occupancy_status) > 20)
                  + count(*) FILTER (WHERE length(traffic_level) > 20) FROM fact_occupancy), false
    UNION ALL SELECT 'bad_load_timestamp',
        (SELECT count(*) FROM dim_zones WHERE raw_load_timestamp IS NOT NULL AND load_timestamp IS NULL), false
)
SELECT check_name, CAST(violations AS BIGINT) AS violations, advisory, violations = 0 AS passed FROM counts
