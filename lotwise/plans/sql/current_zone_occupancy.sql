WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY spot_id ORDER BY event_timestamp DESC, id DESC) AS rn FROM fact_occupancy
    ) WHERE rn = 1 AND zone_id IS NOT NULL
)
SELECT d.zone_name, d.total_capacity, CAST(count(*) AS BIGINT) AS spots_reporting,
       CAST(count(*) FILTER (WHERE l.is_occupied = 1) AS BIGINT) AS occupied_spots
FROM latest l JOIN dim_zones d ON d.zone_id = l.zone_id
GROUP BY 1, 2
