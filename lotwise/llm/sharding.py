"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one sorting task gets; a parameter of speed alone.
ROWS_PER_BUCKET = 10_000


def ranked(rows: DataFrame, group: list[str], share: Column, order: list[str], buckets: int) -> DataFrame:
    """``rows`` with ``rank``, from 0 without gaps within each group, by ``share`` and then ``order``.

    ``share`` is spread evenly over 0 to 1. It cuts each group into ranges, so that no task ever
    sorts a whole group: a row's rank is its place in its range plus the rows of all ranges before.
    """
    rows = rows.withColumn("_share", share).withColumn("_range", F.floor(F.col("_share") * buckets))
    keys = [*group, "_range"]
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys).count().select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("_share", *order))
    placed = rows.withColumn("_place", place)
    same = [placed[k].eqNullSafe(offsets[k]) for k in keys]
    joined = placed.join(offsets, same).select(placed["*"], (F.col("_before") + F.col("_place") - 1).alias("rank"))
    return joined.drop("_share", "_range", "_place")


def interleaved_shards(documents: DataFrame, shards: int, key: str, source: str, seed: int = 0, facts: dict[str, Column] | None = None) -> DataFrame:
    """(key, source, shard, slot, and the columns ``facts``) for every row: shards from 0, and slots from 0 without gaps in each.

    Rows are shuffled by a seeded hash of ``key`` within their source. A row's rank there, as a
    fraction of the source's rows, is its position in the mixture, so any stretch of the sorted
    positions holds all sources in proportion. The shards are equal stretches: their row counts
    differ by one at most, and so do, for each source, their shares of it up to rounding.

    Rows with a null source are a source of their own. Rows that share a key are placed one by one.
    An empty table gives an empty one. Only the columns named are read and moved.
    """
    facts = facts or {}
    rows = documents.select(F.col(key).alias("_key"), F.col(source).alias("_source"), *(fact.alias(name) for name, fact in facts.items()))
    total = rows.count()
    buckets = max(256, total // ROWS_PER_BUCKET)
    shuffled = (F.xxhash64(F.lit(seed), "_key").bitwiseAND((1 << 52) - 1)) / F.lit(float(1 << 52))
    within = ranked(rows, ["_source"], shuffled, ["_key"], buckets)
    sizes = rows.groupBy("_source").agg(F.count("*").alias("_rows"))
    sized = within.join(sizes, within["_source"].eqNullSafe(sizes["_source"])).select(within["*"], "_rows")
    position = (F.col("_rank") + 0.5) / F.col("_rows")
    mixed = ranked(sized.withColumnRenamed("rank", "_rank"), [], position, ["_source", "_rank"], buckets)
    shard = F.floor(F.col("rank") * shards / F.lit(max(total, 1)))
    first = F.ceil(shard * F.lit(total) / shards)
    return mixed.select(
        F.col("_key").alias(key), F.col("_source").alias(source), shard.cast("int").alias("shard"), (F.col("rank") - first).alias("slot"), *facts
    )
