SELECT z.src_row, z.community_name_en, z.park_spaces_count,
       CASE WHEN z.community_name_en IS NOT DISTINCT FROM 'Unknown' THEN 'sentinel'
            WHEN NOT coalesce(z.park_spaces_count > 0, false) THEN 'capacity'
            ELSE 'duplicate' END AS reason
FROM zone_capacity z
WHERE z.src_row NOT IN (SELECT src_row FROM dim_zones)
