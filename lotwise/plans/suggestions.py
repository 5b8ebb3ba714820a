"""Spelling help: the closest zone names for lookup entries whose zone isn't in the dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.plans.facts import lookup_missing


def shortened(text: Column, most: int) -> Column:
    """``text`` and everything that is left of it after deleting up to ``most`` characters, without repeats."""
    found = last = F.array(text)
    for _ in range(most):
        # Positions in an empty text would count backwards from 1, so it has none.
        last = F.array_distinct(
            F.flatten(
                F.transform(
                    F.filter(last, lambda t: F.length(t) > 0),
                    lambda t: F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(t.substr(F.lit(1), i - 1), t.substr(i + 1, F.length(t)))),
                )
            )
        )
        found = F.array_union(found, last)
    return found


def closest(wanted: DataFrame, names: DataFrame, max_distance: int) -> DataFrame:
    """(target, suggestion, distance): for each ``target`` of ``wanted`` its closest ``zone_name`` values in ``names``, ties included.

    Two texts at most d edits apart become equal after deleting at most d characters from each. So both sides are
    joined by their shortened forms, and only texts that share one are compared.
    """
    forms = [
        side.select(F.col(column), F.explode(F.transform(shortened(F.col(column), max_distance), lambda t: F.xxhash64(t))).alias("form"))
        for side, column in ((wanted.select("target").dropna().distinct(), "target"), (names.select("zone_name").dropna().distinct(), "zone_name"))
    ]
    pairs = forms[0].join(forms[1], "form").select("target", "zone_name").distinct()
    near = pairs.withColumn("distance", F.levenshtein("target", "zone_name")).where(F.col("distance") <= max_distance)
    least = F.min("distance").over(Window.partitionBy("target"))
    return near.withColumn("least", least).where("distance = least").select("target", F.col("zone_name").alias("suggestion"), "distance")


def lookup_suggestions(sections: DataFrame, dim: DataFrame, max_distance: int = 2) -> DataFrame:
    """Every lookup entry without a zone, with the zone names fewest edits away, if at most ``max_distance``.

    An edit inserts, deletes or replaces one character. An entry without a close name gives one row with neither
    suggestion nor distance.
    """
    missing = lookup_missing(sections, dim)
    return missing.join(closest(missing, dim, max_distance), "target", "left").select("section", "target", "suggestion", "distance")
