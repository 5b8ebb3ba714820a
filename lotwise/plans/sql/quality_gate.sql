SELECT null_zones, dupes, invalid, (null_zones = 0 AND dupes = 0 AND invalid = 0) AS passed
FROM (
    SELECT CAST(count(*) FILTER (WHERE zone_id IS NULL) AS BIGINT) AS null_zones,
           CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT event_timestamp, spot_id FROM fact_occupancy)) AS BIGINT) AS dupes,
           CAST(count(*) FILTER (WHERE occupancy_status IS NULL OR occupancy_status NOT IN ('Occupied', 'Vacant')) AS BIGINT) AS invalid
    FROM fact_occupancy
)
