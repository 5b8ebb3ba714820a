SELECT id, event_timestamp, spot_id, occupancy_status, is_occupied, peak_hour_flag, vehicle_type, payment_amount,
       parking_duration_mins, weather_temp, traffic_level, zone_name, total_capacity,
       CAST(hour(event_timestamp) AS INTEGER) AS hour, dayname(CAST(event_timestamp AS DATE)) AS day_of_week
FROM joined_facts
