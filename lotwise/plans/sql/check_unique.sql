WITH zid AS (SELECT zone_id AS v, count(*) AS n FROM dim_zones GROUP BY 1),
     zname AS (SELECT zone_name AS v, count(*) AS n FROM dim_zones GROUP BY 1),
     fid AS (SELECT id AS v, count(*) AS n FROM fact_occupancy GROUP BY 1)
SELECT 'dim_zones.zone_id' AS constraint_name,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND n > 1) AS BIGINT) AS repeated_values,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM zid
UNION ALL
SELECT 'dim_zones.zone_name', CAST(count(*) FILTER (WHERE v IS NOT NULL AND n > 1) AS BIGINT), CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM zname
UNION ALL
SELECT 'fact_occupancy.id', CAST(count(*) FILTER (WHERE v IS NOT NULL AND n > 1) AS BIGINT), CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM fid
