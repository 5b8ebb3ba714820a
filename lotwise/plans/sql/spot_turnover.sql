SELECT d.zone_name, CAST(f.event_timestamp AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE f.prev IS NOT NULL AND f.prev <> f.is_occupied) AS BIGINT) AS turnovers
FROM (
    SELECT *, lag(is_occupied) OVER (PARTITION BY spot_id ORDER BY event_timestamp, id) AS prev FROM fact_occupancy
) f JOIN dim_zones d ON d.zone_id = f.zone_id
GROUP BY 1, 2
