SELECT zone_name, date_trunc('hour', event_timestamp) AS hour_start,
       CAST(count(*) AS BIGINT) AS total_events, CAST(sum(is_occupied) AS BIGINT) AS occupied_events
FROM joined_facts GROUP BY 1, 2
