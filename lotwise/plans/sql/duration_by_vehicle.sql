SELECT vehicle_type, CAST(count(*) AS BIGINT) AS readings, CAST(count(parking_duration_mins) AS BIGINT) AS durations,
       avg(parking_duration_mins) AS avg_duration, max(parking_duration_mins) AS max_duration
FROM joined_facts WHERE vehicle_type IS NOT NULL GROUP BY 1
