"""Order-dependent operators that scale: gap-free numbering and running maxima.

A global ``row_number().over(Window.orderBy(...))`` moves every row into one
partition. These operators instead cut the ordering key into contiguous
buckets derived from the data (equal-width ranges of the key, or ranges between
its quantiles where it is uneven), aggregate one small row per bucket, turn those rows into
prefix offsets on the driver, and broadcast the offsets. Each bucket is then
finished with a window partitioned by the bucket, so the work spreads over
the whole cluster and the result is independent of how the input is split.

The per-bucket table has at most ``max_buckets`` rows, a bound
fixed by parameters rather than by the data, which is what makes it safe to
collect and broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_B = "__bucket"


@dataclass(frozen=True)
class BucketPlan:
    """How an ordering key is cut into contiguous buckets: at equal distances, or at the given edges."""

    low: int
    width: int
    edges: list[int]  # the smallest key of every bucket but the first; empty for equal distances
    stats: list[tuple[int, int, object]]  # (bucket, rows, max value), in key order
    rows: int

    def bucket(self, key: Column) -> Column:
        if not self.edges:
            return F.call_function("div", key - F.lit(self.low), F.lit(self.width))
        # A binary search for the number of edges up to the key.
        edges, steps = F.lit(self.edges), [1 << k for k in reversed(range(len(self.edges).bit_length()))]
        found = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(edges, at + step - 1) <= key, at + step).otherwise(at))
        return found.cast("long")


def _shuffle_partitions(df: DataFrame) -> int:
    try:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


def plan_buckets(
    df: DataFrame,
    order_col: str,
    value_col: str | None = None,
    *,
    rows_per_bucket: int = 2_000_000,
    min_rows_per_bucket: int = 20_000,
    max_buckets: int = 100_000,
    uneven: float = 2.0,
) -> BucketPlan:
    """Cut ``order_col`` into buckets of about ``rows_per_bucket`` rows.

    Runs two narrow aggregations over ``order_col`` (and ``value_col``). If some bucket of equal width holds more than
    ``uneven`` times its share, because keys cluster or lie far out, a sketch of the key's quantiles
    gives the edges instead, and no bucket exceeds that.
    """
    key = F.col(order_col)
    agg = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(key).alias("n"), F.count_if(key.isNull()).alias("nulls")).first()
    if agg["nulls"]:
        raise ValueError(f"{agg['nulls']} rows have no {order_col}, which sets their order")
    n = int(agg["n"] or 0)
    if n == 0:
        return BucketPlan(0, 1, [], [], 0)
    lo, hi = int(agg["lo"]), int(agg["hi"])
    wanted = max(math.ceil(n / rows_per_bucket), min(_shuffle_partitions(df), math.ceil(n / min_rows_per_bucket)))
    buckets = max(1, min(wanted, max_buckets))
    if buckets == 1:
        # Small input: one bucket, and nothing lies before it.
        return BucketPlan(lo, hi - lo + 1, [], [(0, n, None)], n)

    value = F.max(value_col) if value_col else F.lit(None)

    def counted(plan: BucketPlan) -> BucketPlan:
        found = df.groupBy(plan.bucket(key).alias(_B)).agg(F.count(F.lit(1)).alias("c"), value.alias("mx")).collect()
        return replace(plan, stats=sorted(((int(r[_B]), int(r["c"]), r["mx"]) for r in found), key=lambda s: s[0]))

    plan = counted(BucketPlan(lo, max(1, math.ceil((hi - lo + 1) / buckets)), [], [], n))
    if max(c for _, c, _ in plan.stats) > uneven * n / buckets:
        shares = [k / buckets for k in range(1, buckets)]
        # The sketch errs by a tenth of a bucket at most.
        edges = df.agg(F.percentile_approx(key.cast("long"), shares, 10 * buckets).alias("edges")).first()["edges"]
        plan = counted(BucketPlan(lo, 1, sorted(set(edges)), [], n))
    return plan


def number_rows(df: DataFrame, order_col: str, id_col: str = "id", **bucket_options) -> DataFrame:
    """Add ``id_col`` = 1..N without gaps in ascending ``order_col``.

    ``order_col`` must be a non-NULL integral key without repeats (a file
    position, for instance). The ids do not depend on partitioning.
    """
    plan = plan_buckets(df, order_col, **bucket_options)
    spark = df.sparkSession
    offsets, running = [], 0
    for b, c, _ in plan.stats:
        offsets.append((b, running))
        running += c
    table = spark.createDataFrame(offsets or [(0, 0)], f"{_B} long, __offset long")
    w = Window.partitionBy(_B).orderBy(order_col)
    out = df.withColumn(_B, plan.bucket(F.col(order_col))).join(F.broadcast(table), _B)
    out = out.withColumn(id_col, (F.col("__offset") + F.row_number().over(w)).cast("long"))
    out = out.drop(_B, "__offset")
    return out


def running_max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, **bucket_options
) -> DataFrame:
    """Add ``out_col`` = greatest ``value_col`` over all rows with a smaller ``order_col``.

    NULL for the first row. ``order_col`` must be a non-NULL integral key
    without repeats; NULL values are ignored, as ``max`` ignores them.
    """
    plan = plan_buckets(df, order_col, value_col, **bucket_options)
    spark = df.sparkSession
    value_type = df.schema[value_col].dataType.simpleString()
    rows, front = [], None
    for b, _, mx in plan.stats:
        rows.append((b, front))
        if mx is not None and (front is None or mx > front):
            front = mx
    table = spark.createDataFrame(rows or [(0, None)], f"{_B} long, __before {value_type}")
    w = Window.partitionBy(_B).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = df.withColumn(_B, plan.bucket(F.col(order_col))).join(F.broadcast(table), _B)
    out = out.withColumn(out_col, F.greatest(F.col("__before"), F.max(value_col).over(w)))
    return out.drop(_B, "__before")
