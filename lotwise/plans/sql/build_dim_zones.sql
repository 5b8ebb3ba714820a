SELECT zone_id, zone_name, community_num, parking_area, total_capacity, load_timestamp
FROM dim_zones ORDER BY zone_id
