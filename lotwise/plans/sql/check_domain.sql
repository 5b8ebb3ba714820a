SELECT CAST(count(*) FILTER (WHERE occupancy_status IS NULL OR occupancy_status NOT IN ('Occupied', 'Vacant')) AS BIGINT) AS invalid_statuses
FROM fact_occupancy
