SELECT f.raw_section AS section, CAST(count(*) AS BIGINT) AS readings,
       CASE WHEN f.raw_section IS NULL THEN 'no section'
            WHEN NOT EXISTS (SELECT 1 FROM section_map s WHERE s.section = f.raw_section) THEN 'unknown section'
            ELSE 'target missing' END AS reason
FROM fact_occupancy f
WHERE f.zone_id IS NULL
GROUP BY f.raw_section
