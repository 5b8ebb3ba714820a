"""Repair of sensor readings: what labels mean in spite of case and spaces, and which of two readings counts.

Every reading is kept or quarantined with the first reason that applies. One pass writes both; a catalog
table points at each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import rules, schemas
from lotwise.functions import normalize_name
from lotwise.operators import lookup_join, number_rows
from lotwise.plans.facts import as_facts

KEPT, INVALID_STATUS, NO_ZONE, SUPERSEDED = "kept", "invalid status", "no zone", "superseded"


def repaired_status(status: Column | str) -> Column:
    """The valid status that ``status`` matches, or NULL."""
    found = normalize_name(status)
    return F.coalesce(*(F.when(found == valid.upper(), valid) for valid in rules.VALID_STATUSES))


def with_section_zone(readings: DataFrame, sections: DataFrame, dim: DataFrame) -> DataFrame:
    """``readings`` with the zone_id and zone_name of the section map entry that matches their section.

    The entry with exactly the reading's label comes first, then the smallest one that matches it apart from case
    and outer spaces.
    """
    names = dim.where("zone_name is not null").groupBy("zone_name").agg(F.min("zone_id").alias("zone_id"))
    entries = sections.select("section", normalize_name("zone_name").alias("zone_name")).where("section is not null")
    entries = lookup_join(entries, names, ["zone_name"], "left").withColumn("zone", F.when(F.col("zone_id").isNotNull(), F.struct("zone_id", "zone_name")))
    exact = entries.groupBy("section").agg(F.min(F.struct("zone_name", "zone")).alias("exact"))
    alike = entries.groupBy(normalize_name("section").alias("label")).agg(F.min(F.struct("section", "zone_name", "zone")).alias("alike"))
    found = lookup_join(readings, exact.withColumnRenamed("section", "Parking_Lot_Section"), ["Parking_Lot_Section"], "left")
    found = lookup_join(found.withColumn("label", normalize_name("Parking_Lot_Section")), alike, ["label"], "left")
    zone = F.when(F.col("exact").isNotNull(), F.col("exact.zone")).otherwise(F.col("alike.zone"))
    return found.withColumn("zone", zone).select(*readings.columns, "zone.zone_id", "zone.zone_name")


def repair_readings(readings: DataFrame, sections: DataFrame, dim: DataFrame) -> DataFrame:
    """Every reading as a fact with repaired status and zone, beside its raw labels and its ``outcome``.

    ``id`` is that of the same reading in the fact table. Of the faultless readings of one spot and time the
    one delivered last is kept.
    """
    numbered = number_rows(readings, "src_row", "id")
    zoned = with_section_zone(numbered.withColumn("raw_status", F.col("Occupancy_Status")), sections, dim)
    zoned = zoned.withColumn("Occupancy_Status", repaired_status("raw_status"))
    fault = F.when(F.col("Occupancy_Status").isNull(), INVALID_STATUS).when(F.col("zone_id").isNull(), NO_ZONE)
    raw = ["src_row", "raw_status", F.col("Parking_Lot_Section").alias("raw_section"), "zone_name", fault.alias("fault")]
    facts = as_facts(zoned, *raw)
    # Few readings share their spot and time with another; only those meet the latest one.
    moment = ["event_timestamp", "spot_id"]
    latest = facts.where("fault is null").groupBy(*moment).agg(F.max("src_row").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n")
    judged = lookup_join(facts, latest, moment, "left", null_safe=True)
    outcome = F.coalesce("fault", F.when(F.col("src_row") < F.col("latest"), SUPERSEDED), F.lit(KEPT))
    return judged.withColumn("outcome", outcome).select(*schemas.FACT_COLUMNS, *schemas.REPAIR_COLUMNS)
