SELECT id, event_timestamp, zone_id, spot_id, occupancy_status, is_occupied, peak_hour_flag,
       vehicle_type, payment_amount, parking_duration_mins, weather_temp, traffic_level
FROM fact_occupancy ORDER BY id
