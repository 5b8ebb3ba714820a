SELECT spot_id, id, event_timestamp, zone_id, occupancy_status, is_occupied FROM (
    SELECT *, row_number() OVER (PARTITION BY spot_id ORDER BY event_timestamp DESC, id DESC) AS rn FROM fact_occupancy
) WHERE rn = 1
