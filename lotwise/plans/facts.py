"""The occupancy fact table, the section lookup and the star join.

Every sensor reading becomes exactly one fact; nothing is dropped or merged.
A reading's zone is found in two exact steps: its lot section label is
looked up in the section map (case and spaces matter), and the map's target
name, upper-cased but not trimmed, is looked up among the dimension's zone
names. A miss at either step leaves ``zone_id`` NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import occupied_flag, peak_flag, with_event_time
from lotwise.operators import lookup_join, number_rows


def section_targets(sections: DataFrame) -> DataFrame:
    """Section map with ``target`` = its zone name upper-cased, not trimmed."""
    return sections.select("section", "zone_name", F.upper("zone_name").alias("target"))


def lookup_status(sections: DataFrame, dim: DataFrame) -> DataFrame:
    """Every section map entry with the zone key it resolves to and 'OK' or 'NOT FOUND'."""
    targets = sections.select("section", F.upper("zone_name").alias("zone_name"))
    resolved = lookup_join(targets, dim, ["zone_name"], "left")
    status = F.when(F.col("zone_id").isNotNull(), "OK").otherwise("NOT FOUND")
    return resolved.select("section", F.col("zone_name").alias("target"), F.col("zone_id").cast("int"), status.alias("status"))


def lookup_missing(sections: DataFrame, dim: DataFrame) -> DataFrame:
    """Section map entries whose target names no zone of the dimension."""
    names = dim.select(F.col("zone_name").alias("target"))
    return section_targets(sections).join(names, "target", "left_anti").select("section", "zone_name", "target")


def section_zone_keys(sections: DataFrame, dim: DataFrame) -> DataFrame:
    """Section label -> zone_id, NULL when the target is not a zone. One row per section."""
    return lookup_status(sections, dim).select(F.col("section").alias("Parking_Lot_Section"), "zone_id")


def build_fact_occupancy(readings: DataFrame, sections: DataFrame, dim: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Turn every sensor reading into an occupancy fact (the ``fact_occupancy`` schema).

    ``id`` numbers the readings 1..N in file order (``src_row``) without gaps;
    Spark broadcasts the section lookup while it is small, and the readings are
    then shuffled once, for the numbering. Spark can't tell the size of a lookup that is still
    to be computed, so large loads pass ``keys``, a cached ``section_zone_keys(sections, dim)``.
    """
    needed = readings.select(
        "src_row",
        "Timestamp",
        "Parking_Spot_ID",
        "Parking_Lot_Section",
        "Occupancy_Status",
        "Vehicle_Type",
        "Payment_Amount",
        "Parking_Duration",
        "Weather_Temperature",
        "Nearby_Traffic_Level",
    )
    numbered = number_rows(needed, "src_row", "id")
    keys = section_zone_keys(sections, dim) if keys is None else keys
    keyed = lookup_join(numbered, keys, ["Parking_Lot_Section"], "left")
    return as_facts(keyed)


def as_facts(keyed: DataFrame, *more: Column | str) -> DataFrame:
    """Numbered readings that have a ``zone_id``, in the columns of the fact table; ``more`` columns may follow."""
    keyed = with_event_time(keyed, "Timestamp", "event_timestamp")
    ts = F.col("event_timestamp")
    return keyed.select(
        F.col("id").cast("long"),
        ts,
        F.col("zone_id").cast("int"),
        F.col("Parking_Spot_ID").cast("int").alias("spot_id"),
        F.col("Occupancy_Status").alias("occupancy_status"),
        occupied_flag("Occupancy_Status").alias("is_occupied"),
        peak_flag(ts).alias("peak_hour_flag"),
        F.col("Vehicle_Type").alias("vehicle_type"),
        F.col("Payment_Amount").cast("double").alias("payment_amount"),
        F.col("Parking_Duration").cast("int").alias("parking_duration_mins"),
        F.col("Weather_Temperature").cast("double").alias("weather_temp"),
        F.col("Nearby_Traffic_Level").alias("traffic_level"),
        *more,
    )


def star_join(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts with their zone's name and capacity; facts without a matching zone drop out."""
    joined = lookup_join(facts, dim, ["zone_id"], "inner")
    return joined.select(
        "id",
        "event_timestamp",
        "spot_id",
        "occupancy_status",
        "is_occupied",
        "peak_hour_flag",
        "vehicle_type",
        "payment_amount",
        "parking_duration_mins",
        "weather_temp",
        "traffic_level",
        "zone_name",
        "total_capacity",
    )
