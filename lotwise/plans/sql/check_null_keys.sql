SELECT CAST(count(*) FILTER (WHERE zone_id IS NULL) AS BIGINT) AS null_zone_ids FROM fact_occupancy
