SELECT section, target, zone_id, CASE WHEN zone_id IS NOT NULL THEN 'OK' ELSE 'NOT FOUND' END AS status FROM section_keys
