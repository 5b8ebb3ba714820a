SELECT DISTINCT zone_name FROM joined_facts
