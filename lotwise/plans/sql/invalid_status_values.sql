SELECT occupancy_status AS status, CAST(count(*) AS BIGINT) AS readings
FROM fact_occupancy
WHERE occupancy_status IS NULL OR occupancy_status NOT IN ('Occupied', 'Vacant')
GROUP BY occupancy_status
