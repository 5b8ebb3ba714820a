"""Joins of a large table with a lookup whose keys are unique."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def lookup_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str, null_safe: bool = False) -> DataFrame:
    """An ordinary join; Spark broadcasts a small lookup and splits the partitions of a hot key.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. With ``null_safe`` a NULL key matches a
    NULL lookup key. A filtering join keeps the large side's columns, in their order.
    """
    if null_safe:
        renamed = small.select(*(small[c].alias(f"__r_{c}") if c in on else small[c] for c in small.columns))
        same = reduce(lambda a, b: a & b, (big[k].eqNullSafe(renamed[f"__r_{k}"]) for k in on))
        joined = big.join(renamed, same, how)
        joined = joined if how in ("left_semi", "left_anti") else joined.drop(*(f"__r_{k}" for k in on))
    else:
        joined = big.join(small, list(on), how)
    return joined.select(*big.columns) if how in ("left_semi", "left_anti") else joined
