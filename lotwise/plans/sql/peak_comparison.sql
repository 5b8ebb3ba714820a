SELECT CASE WHEN peak_hour_flag = 1 THEN 'Peak hours' ELSE 'Off-peak' END AS period,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST((2000 * sum(is_occupied) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS avg_occupancy_pct
FROM fact_occupancy
GROUP BY peak_hour_flag ORDER BY peak_hour_flag DESC
