SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST((2000 * sum(is_occupied) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS avg_occupancy_pct
FROM fact_occupancy
GROUP BY 1 ORDER BY 1
