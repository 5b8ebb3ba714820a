"""Keep the first row per key in file order, robust to hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per ``keys`` value: the row with the smallest ``order_col``.

    NULL keys form one group, like equal values. Written as ``min(struct)``
    in a grouped aggregate rather than a ``row_number`` window: Spark combines
    each key on the map side first, so a key holding a third of all rows still
    sends only one row per task through the shuffle.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in others])
    first = df.groupBy(*keys).agg(F.min(packed).alias("__first"))
    return first.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in [order_col, *others]])
