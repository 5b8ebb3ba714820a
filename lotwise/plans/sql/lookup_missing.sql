SELECT section, zone_name, target FROM section_keys WHERE zone_id IS NULL
