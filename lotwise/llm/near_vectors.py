"""Near-duplicate vectors: learnt binary codes find candidates, the vectors themselves decide."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components
from lotwise.llm.saved import saved

#: Distinct vectors on which the codes are learnt, and rounds of learning.
SAMPLE, ROUNDS = 10_000, 30
#: Part of the pairs at the very threshold that some table should bring together.
RECALL = 0.93
#: Vectors that are compared with each other at a time; larger groups are compared block by block.
BLOCK = 512


def tables_for(rows: int, least: float) -> tuple[int, int]:
    """(number of tables, bits in each) so that groups stay small and RECALL is met for pairs at cosine ``least``."""
    bits = min(16, max(8, ceil(log2(max(rows, 1) / 200))))
    equal = (1 - acos(least) / pi) ** bits
    return ceil(log(1 - RECALL) / log(1 - equal)), bits


def iterative_quantisation(sample: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """[dimension, bit]: directions whose signs are balanced bits that keep neighbours alike.

    The sample's main axes are rotated so that its points lie as near as possible to the corners
    of a cube: codes and rotation are fitted to each other in turn.
    """
    _, axes = np.linalg.eigh(np.cov(sample, rowvar=False))
    main = axes[:, ::-1][:, :bits]
    points = (sample - sample.mean(axis=0)) @ main
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(main.shape[1],) * 2))[0]
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = left @ right
    return main @ rotation


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    return rows / np.linalg.norm(rows / np.abs(rows).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(rows).max(axis=1, keepdims=True)


def code_function(sample: np.ndarray, tables: int, bits: int) -> Callable[..., Column]:
    """A function of a vector column that gives its code in every table."""
    rotations = ceil(tables * bits / sample.shape[1])
    directions = np.concatenate([iterative_quantisation(sample, sample.shape[1], seed) for seed in range(rotations)], axis=1)
    middle = sample.mean(axis=0)

    def codes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            signs = (unit(vectors) - middle) @ directions > 0 if len(vectors) else np.empty((0, directions.shape[1]))
            parts = signs[:, : tables * bits].reshape(len(vectors), tables, bits) @ (1 << np.arange(bits))
            yield pd.Series(list(parts.astype(np.int32)))

    return F.pandas_udf(codes, "array<int>")


def compared(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that links the vectors of one group, or those of two blocks of it with each other.

    A pair counts in the first table alone that brings it together. For each vector with links
    it gives the sum of their ``copies``, and one node of its linked neighbourhood in the group.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        vectors, codes = unit(group["vector"]), np.array(group["codes"].tolist())
        block, table = group["block"].to_numpy(), int(group["table"].iloc[0])
        linked = vectors @ vectors.T >= least
        np.fill_diagonal(linked, False)
        if group["low"].iloc[0] != group["high"].iloc[0]:
            linked &= block[:, None] != block
        fresh = linked.copy()
        for earlier in range(table):
            fresh &= codes[:, None, earlier] != codes[:, earlier]
        node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
        hub, before = node, None
        while before is None or (hub != before).any():
            before = hub
            hub = np.minimum(hub, np.where(linked, hub, np.iinfo(np.int64).max).min(axis=1))
        some = linked.any(axis=1)
        return pd.DataFrame({"node": node, "links": fresh @ copies, "hub": hub})[some]

    return compare


def near_vectors(vectors: DataFrame, key: str, vector: str, least: float = 0.9) -> DataFrame:
    """(key, links, component) for every row: how many others have a cosine of ``least`` or more with it.

    ``component`` is the smallest key reachable by links. Equal vectors are one point with copies.
    Vectors that are null or zero, or have null or non-finite components, link with nothing, and so do
    those of another length than most. An empty table gives an empty one.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    lengths = rows.where(usable(F.col("vector"))).groupBy(F.size("vector").alias("size")).count()
    size = (lengths.orderBy(F.desc("count"), "size").first() or [0])[0]
    fit = rows.where(usable(F.col("vector")) & (F.size("vector") == size))
    points = saved(fit.groupBy("vector").agg(F.min("key").alias("node"), F.count("*").alias("copies")))
    alone = rows.select("key", F.lit(0).cast("long").alias("links"), F.col("key").alias("component"))
    if (count := points.count()) < 1:
        return alone.withColumnRenamed("key", key)
    tables, bits = tables_for(count, least)
    sample = unit(points.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toPandas()["vector"])
    coded = saved(points.withColumn("codes", code_function(np.concatenate([sample, -sample[:1]]), tables, bits)("vector")))
    placed = coded.select("*", F.posexplode("codes").alias("table", "code"))
    crowds = placed.groupBy("table", "code").count().where(F.col("count") > BLOCK)
    crowds = crowds.select("table", "code", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    spread = placed.join(crowds, ["table", "code"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    spread = spread.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    spread = spread.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    groups = spread.drop("with", "blocks").groupBy("table", "code", "low", "high")
    found = saved(groups.applyInPandas(compared(least), "node long, links long, hub long"))
    sums = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "hub"))
    classes = points.join(sums, "node", "left").join(components, "node", "left")
    classes = saved(
        classes.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    )
    joined = rows.join(classes, "vector", "left")
    return joined.select(F.col("key").alias(key), F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "key").alias("component"))
