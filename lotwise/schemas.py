"""Schemas of the raw inputs, the warehouse tables and the report views."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_ZONES = T.StructType(
    [
        T.StructField("src_row", T.LongType()),
        T.StructField("community_name_ar", T.StringType()),
        T.StructField("community_name_en", T.StringType()),
        T.StructField("community_num", T.IntegerType()),
        T.StructField("parking_area", T.StringType()),
        T.StructField("park_spaces_count", T.IntegerType()),
        T.StructField("load_timestamp", T.StringType()),
    ]
)

SECTION_MAP = T.StructType(
    [
        T.StructField("section", T.StringType()),
        T.StructField("zone_name", T.StringType()),
    ]
)

RAW_READINGS = T.StructType(
    [
        T.StructField("src_row", T.LongType()),
        T.StructField("Timestamp", T.StringType()),
        T.StructField("Parking_Spot_ID", T.IntegerType()),
        T.StructField("Parking_Lot_Section", T.StringType()),
        T.StructField("Occupancy_Status", T.StringType()),
        T.StructField("Vehicle_Type", T.StringType()),
        T.StructField("Payment_Amount", T.DoubleType()),
        T.StructField("Parking_Duration", T.IntegerType()),
        T.StructField("Weather_Temperature", T.DoubleType()),
        T.StructField("Nearby_Traffic_Level", T.StringType()),
        T.StructField("Sensor_Battery_Pct", T.DoubleType()),
        T.StructField("Device_Log", T.StringType()),
    ]
)

DIM_ZONES = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("community_num", T.IntegerType()),
        T.StructField("parking_area", T.StringType()),
        T.StructField("total_capacity", T.IntegerType()),
        T.StructField("load_timestamp", T.TimestampNTZType()),
    ]
)

FACT_OCCUPANCY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("spot_id", T.IntegerType()),
        T.StructField("occupancy_status", T.StringType()),
        T.StructField("is_occupied", T.ShortType()),
        T.StructField("peak_hour_flag", T.ShortType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("payment_amount", T.DoubleType()),
        T.StructField("parking_duration_mins", T.IntegerType()),
        T.StructField("weather_temp", T.DoubleType()),
        T.StructField("traffic_level", T.StringType()),
    ]
)

# What repaired readings have beside the columns of a fact.
REPAIR = T.StructType(
    [
        T.StructField("src_row", T.LongType()),
        T.StructField("raw_status", T.StringType()),
        T.StructField("raw_section", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)

DIM_COLUMNS = tuple(f.name for f in DIM_ZONES.fields)
FACT_COLUMNS = tuple(f.name for f in FACT_OCCUPANCY.fields)
REPAIR_COLUMNS = tuple(f.name for f in REPAIR.fields)
RAW_READING_COLUMNS = tuple(f.name for f in RAW_READINGS.fields)
RAW_ZONE_COLUMNS = tuple(f.name for f in RAW_ZONES.fields)


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
