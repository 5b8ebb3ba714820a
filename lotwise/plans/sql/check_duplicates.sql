SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT event_timestamp, spot_id FROM fact_occupancy)) AS BIGINT) AS duplicate_readings
FROM fact_occupancy
