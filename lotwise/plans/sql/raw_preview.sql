SELECT src_row, "Timestamp", Parking_Spot_ID, Parking_Lot_Section, Occupancy_Status, Vehicle_Type, Payment_Amount,
       Parking_Duration, Weather_Temperature, Nearby_Traffic_Level, Sensor_Battery_Pct, Device_Log
FROM sensor_readings ORDER BY src_row LIMIT 5
