"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is the smallest node reachable.

    ``links`` has two columns of one ordered type; their names, order and repeats don't matter,
    and rows with a null or with twice the same node link nothing.

    Each round hangs every node below its smallest neighbour, follows those pointers to the top in
    steps of doubling length, and replaces the nodes of all links by where they have arrived. Links
    between nodes with the same top vanish, and the next round links the tops that are left. A node with very many links
    only ever takes part in plain joins, which Spark splits, and in combined minima.
    """
    a, b = links.columns
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node <> other")
    pairs = saved(pairs.union(pairs.select("other", "node")).distinct())
    found = saved(pairs.select("node", F.col("node").alias("component")).distinct())
    while not pairs.isEmpty():
        up = saved(pairs.groupBy("node").agg(F.min("other").alias("above")).where("above < node"))
        climbing = True
        while climbing:
            higher = up.select(F.col("node").alias("above"), F.col("above").alias("higher"))
            joined = up.select("node", "above").join(higher, "above", "left")
            up = saved(joined.select("node", F.coalesce("higher", "above").alias("above"), F.col("higher").isNotNull().alias("moved")))
            climbing = not up.where("moved").isEmpty()
        pairs = saved(moved(moved(pairs, "node", up), "other", up).where("node <> other").distinct())
        found = saved(moved(found, "component", up))
    return found


def moved(frame: DataFrame, column: str, up: DataFrame) -> DataFrame:
    """``frame`` with each value of ``column`` replaced by the node above it, if there is one."""
    steps = up.select(F.col("node").alias(column), F.col("above").alias("_above"))
    values = [F.coalesce("_above", column).alias(column) if c == column else F.col(c) for c in frame.columns]
    return frame.join(steps, column, "left").select(*values)
