SELECT event_timestamp, spot_id, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT occupancy_status) + max(CASE WHEN occupancy_status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS statuses,
       min(id) AS first_id
FROM fact_occupancy
GROUP BY event_timestamp, spot_id
HAVING count(*) > 1
