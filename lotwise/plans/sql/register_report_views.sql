SELECT 'vw_zone_occupancy' AS view_name, CAST(count(DISTINCT zone_id) AS BIGINT) AS rows FROM joined_facts
UNION ALL SELECT 'vw_hourly_occupancy', CAST(count(DISTINCT hour(event_timestamp)) AS BIGINT) FROM fact_occupancy
UNION ALL SELECT 'vw_peak_comparison', CAST(count(DISTINCT peak_hour_flag) AS BIGINT) FROM fact_occupancy
