SELECT zone_name, CAST(event_timestamp AS DATE) AS event_date,
       CAST(count(*) AS BIGINT) AS total_events, CAST(sum(is_occupied) AS BIGINT) AS occupied_events,
       CAST((2000 * sum(is_occupied) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS avg_occupancy_pct
FROM joined_facts GROUP BY 1, 2
