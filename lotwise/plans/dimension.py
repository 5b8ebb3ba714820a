"""The zone dimension: cleaning the zone register, and the rows it leaves out.

Rules, in this order (file order is ascending ``src_row``):

1. drop rows whose raw name is exactly ``Unknown`` (a NULL name is kept);
2. drop rows whose capacity is NULL or not above 0;
3. normalise the name: strip Unicode white space at both ends, upper-case;
4. keep the first remaining row per normalised name;
5. number the kept rows 1..N in file order.

Because the filters run before the de-duplication, a name whose first
listing has no capacity is represented by its next listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise import rules
from lotwise.functions import normalize_name, try_parse_timestamp
from lotwise.operators import keep_first, lookup_join, number_rows


def is_sentinel(name_col: str = "community_name_en"):
    """True for the exact placeholder name; never NULL (a NULL name is not a sentinel)."""
    return F.col(name_col).eqNullSafe(rules.SENTINEL_ZONE_NAME)


def has_capacity(capacity_col: str = "park_spaces_count"):
    """True when the capacity is present and above 0; never NULL."""
    return F.coalesce(F.col(capacity_col) > 0, F.lit(False))


def candidate_zones(zones: DataFrame) -> DataFrame:
    """Register rows that pass the sentinel and capacity filters, with their normalised name."""
    kept = zones.where(~is_sentinel() & has_capacity())
    return kept.withColumn("zone_name", normalize_name("community_name_en"))


def first_listings(zones: DataFrame) -> DataFrame:
    """One row per normalised name: the first candidate listing in file order."""
    cols = ["zone_name", "src_row", "community_num", "parking_area", "park_spaces_count", "load_timestamp"]
    return keep_first(candidate_zones(zones).select(*cols), ["zone_name"], "src_row")


def build_dim_zones(zones: DataFrame) -> DataFrame:
    """Clean the zone register into ``dim_zones`` (one row per kept zone)."""
    numbered = number_rows(first_listings(zones), "src_row", "zone_id")
    dim = numbered.select(
        F.col("zone_id").cast("int"),
        F.col("zone_name"),
        F.col("community_num").cast("int"),
        F.col("parking_area"),
        F.col("park_spaces_count").cast("int").alias("total_capacity"),
        try_parse_timestamp("load_timestamp").alias("load_timestamp"),
    )
    return dim


def zone_rejects(zones: DataFrame) -> DataFrame:
    """Register rows left out of the dimension, each with the first reason that applies.

    Reasons: ``sentinel`` (name exactly ``Unknown``), ``capacity`` (NULL or
    not above 0), ``duplicate`` (an earlier row with the same normalised name
    passed both filters). Kept plus rejected rows equal the register.
    """
    reason = (
        F.when(is_sentinel(), "sentinel").when(~has_capacity(), "capacity")
    )
    filtered = zones.withColumn("reason", reason).where(F.col("reason").isNotNull())
    kept = first_listings(zones).select("zone_name", F.col("src_row").alias("kept_src_row"))
    candidates = candidate_zones(zones)
    dupes = lookup_join(candidates, kept, ["zone_name"], "inner", null_safe=True)
    dupes = dupes.where(F.col("src_row") != F.col("kept_src_row")).withColumn("reason", F.lit("duplicate"))
    cols = ["src_row", "community_name_en", "park_spaces_count", "reason"]
    return filtered.select(*cols).unionByName(dupes.select(*cols))


def zone_name_conflicts(zones: DataFrame) -> DataFrame:
    """Normalised names listed more than once among the candidate rows, with the row that wins."""
    grouped = candidate_zones(zones).groupBy("zone_name").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("park_spaces_count").alias("capacities"),
        F.min(F.struct("src_row", "park_spaces_count")).alias("__first"),
    )
    return grouped.where(F.col("listings") > 1).select(
        "zone_name",
        F.col("listings").cast("long"),
        F.col("capacities").cast("long"),
        F.col("__first.src_row").cast("long").alias("kept_src_row"),
        F.col("__first.park_spaces_count").cast("int").alias("kept_capacity"),
    )
