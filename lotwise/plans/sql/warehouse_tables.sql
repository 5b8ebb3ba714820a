-- Reference definitions of the zone dimension and the occupancy facts, as
-- common table expressions over the raw tables zone_capacity, section_map
-- and sensor_readings. Every other reference query in this folder reads
-- dim_zones, fact_occupancy and joined_facts from here.
zone_candidates AS (
    SELECT src_row, community_num, parking_area, park_spaces_count, load_timestamp,
           upper(regexp_replace(community_name_en,
               '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g')) AS zone_name
    FROM zone_capacity
    WHERE community_name_en IS DISTINCT FROM 'Unknown' AND coalesce(park_spaces_count > 0, false)
),
zone_first AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY zone_name ORDER BY src_row) AS rn FROM zone_candidates
    ) WHERE rn = 1
),
dim_zones AS (
    SELECT CAST(row_number() OVER (ORDER BY src_row) AS INTEGER) AS zone_id,
           zone_name,
           CAST(community_num AS INTEGER) AS community_num,
           parking_area,
           CAST(park_spaces_count AS INTEGER) AS total_capacity,
           CASE WHEN regexp_matches(load_timestamp, '^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{2}:\d{2}(\.\d{1,9})?$')
                THEN TRY_CAST(load_timestamp AS TIMESTAMP) END AS load_timestamp,
           src_row,
           load_timestamp AS raw_load_timestamp
    FROM zone_first
),
section_keys AS (
    SELECT s.section, s.zone_name, upper(s.zone_name) AS target, d.zone_id
    FROM section_map s LEFT JOIN dim_zones d ON d.zone_name = upper(s.zone_name)
),
fact_occupancy AS (
    SELECT CAST(row_number() OVER (ORDER BY r.src_row) AS BIGINT) AS id,
           CAST(r."Timestamp" AS TIMESTAMP) AS event_timestamp,
           k.zone_id,
           CAST(r.Parking_Spot_ID AS INTEGER) AS spot_id,
           r.Occupancy_Status AS occupancy_status,
           CAST(CASE WHEN r.Occupancy_Status = 'Occupied' THEN 1 ELSE 0 END AS SMALLINT) AS is_occupied,
           CAST(CASE WHEN hour(CAST(r."Timestamp" AS TIMESTAMP)) IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END AS SMALLINT) AS peak_hour_flag,
           r.Vehicle_Type AS vehicle_type,
           r.Payment_Amount AS payment_amount,
           CAST(r.Parking_Duration AS INTEGER) AS parking_duration_mins,
           r.Weather_Temperature AS weather_temp,
           r.Nearby_Traffic_Level AS traffic_level,
           r.Parking_Lot_Section AS raw_section,
           r.src_row
    FROM sensor_readings r LEFT JOIN section_keys k ON k.section = r.Parking_Lot_Section
),
joined_facts AS (
    SELECT f.*, d.zone_name, d.total_capacity
    FROM fact_occupancy f JOIN dim_zones d ON f.zone_id = d.zone_id
)
