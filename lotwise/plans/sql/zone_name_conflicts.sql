SELECT zone_name, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(DISTINCT park_spaces_count) AS BIGINT) AS capacities,
       CAST(min(src_row) AS BIGINT) AS kept_src_row,
       CAST(arg_min(park_spaces_count, src_row) AS INTEGER) AS kept_capacity
FROM zone_candidates
GROUP BY zone_name
HAVING count(*) > 1
