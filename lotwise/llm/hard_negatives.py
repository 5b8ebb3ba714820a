"""Hard negatives: for an anchor and a positive, the rows of other labels that score nearly as high.

Every vector gets a one-bit code: the signs of its rotated components. Stored beside it is how far the
vector points along its code. With a coarse form of the anchor, counting common bits gives an estimate of
the score, and the Cauchy-Schwarz inequality for what code and vector don't share bounds its error. Only
rows whose interval could still matter are scored with whole numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.saved import saved

#: Numbers in the vectors that a task gets at a time, of rows and of anchors.
ROW_NUMBERS, ANCHOR_NUMBERS = 1 << 19, 1 << 21
#: Bits for each component of an anchor when it is compared with codes.
PLANES = 4
#: Part of the vectors' lengths that rounding may add to an interval.
ROUNDING = 1e-9
#: Whole numbers up to here are exact as floating-point numbers.
EXACT = 1 << 53


class Codes(NamedTuple):
    """Codes of many vectors: bits, how far each vector points along its code, and its length."""

    bits: np.ndarray
    along: np.ndarray
    length: np.ndarray


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit numbers."""
    spare = -bits.shape[1] % 64
    return np.packbits(np.pad(bits, ((0, 0), (0, spare))), axis=1).view(np.uint64)


def coded(rotated: np.ndarray) -> Codes:
    return Codes(packed(rotated > 0), np.abs(rotated).sum(axis=1) / sqrt(rotated.shape[1]), np.linalg.norm(rotated, axis=1))


def intervals(codes: Codes, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(least, most) that the inner product of each coded vector with one rotated anchor can be."""
    low = rotated.min()
    step = (rotated.max() - low) / ((1 << PLANES) - 1) or 1.0
    levels = np.rint((rotated - low) / step).astype(np.uint8)
    coarse = low + step * levels
    planes = packed(np.stack([levels >> p & 1 for p in range(PLANES)]))
    counts = sum(np.bitwise_count(codes.bits & plane).sum(axis=1, dtype=np.int64) << p for p, plane in enumerate(planes))
    positive = low * np.bitwise_count(codes.bits).sum(axis=1, dtype=np.int64) + step * counts
    shared = (2 * positive - coarse.sum()) / sqrt(len(rotated))
    rest = np.sqrt(np.maximum(codes.length**2 - codes.along**2, 0) * np.maximum(coarse @ coarse - shared**2, 0))
    rest += codes.length * (np.linalg.norm(rotated - coarse) + ROUNDING * np.linalg.norm(rotated))
    estimate = codes.along * shared
    return estimate - rest, estimate + rest


def products(vectors: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers with one more."""
    if np.abs(vectors).max(initial=0) * float(np.abs(one).sum()) < EXACT:
        return (vectors.astype(np.float64) @ one.astype(np.float64)).astype(np.int64)
    return vectors @ one


def unpacked(column: pd.Series, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.int64).reshape(len(column), size)


def best(size: int, rotation: np.ndarray, same: bool, most: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function that gives, for each anchor's ranges of scores, the ``most`` highest-scoring rows in them.

    Rows are those of the anchor's label if ``same``, else those of other labels; an anchor is no match of its own.
    """

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(anchors):
            vectors, wanted = unpacked(rows["numbers"], size), unpacked(anchors["numbers"], size)
            codes = Codes(np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1), rows["along"].to_numpy(), rows["length"].to_numpy())
            keys, labels = rows["key"].to_numpy(), rows["label"].to_numpy()
            for anchor, label, one, turned, ranges in zip(anchors["key"], anchors["label"], wanted, wanted @ rotation, anchors["ranges"]):
                least, greatest = intervals(codes, turned)
                allowed = (labels == label) & (keys != anchor) if same else labels != label
                for asked in ranges:
                    low, high = asked["low"], asked["high"]
                    sure = least[allowed & (least >= low) & (greatest <= high)]
                    needed = max(low, np.partition(sure, -most)[-most]) if len(sure) >= most else low
                    possible = np.flatnonzero(allowed & (greatest >= needed) & (least <= high))
                    scores = products(vectors[possible], one)
                    inside = (scores >= low) & (scores <= high)
                    possible, scores = possible[inside], scores[inside]
                    if len(scores) > most:
                        high_enough = scores >= np.partition(scores, -most)[-most]
                        possible, scores = possible[high_enough], scores[high_enough]
                    top = sorted(zip((-scores).tolist(), keys[possible].tolist()))[:most]
                    found += [(anchor, asked["match"], asked["high"], key, -score) for score, key in top]
        return pd.DataFrame(found, columns=["anchor", "match", "match_score", "key", "score"])

    return search


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))


def hard_negatives(
    vectors: DataFrame, key: str, vector: str, label: str, anchor: Column,
    scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80,
) -> DataFrame:
    """(anchor, positive, rank, negative, positive_score, negative_score), ranks from 1.

    A score is the inner product of two vectors whose components were multiplied by ``scale`` and rounded down; it
    has to fit 64 bits. Higher scores come first, ties by smaller key. An anchor's positives are its first
    rows of the same label, and each one's negatives the first rows of other labels that score at least
    ``least_percent`` of it and no more than it. ``anchor`` is a condition that picks the anchors; they are
    compared with all rows, block by block.

    Rows with a null key or label, or with a vector that is null or has null or non-finite components, take no
    part. Of rows that share a key the one with the smallest label and vector does. Shorter vectors end in
    zeros. An anchor without positives, or a positive without negatives, has no rows.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"), anchor.alias("anchor"))
    rows = rows.where(F.col("key").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    rows = saved(rows.groupBy("key").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("key", "row.*"))
    facts = rows.agg(F.max(F.size("vector")), F.count("*"), F.count_if("anchor")).first()
    size, n_rows, n_anchors = max(facts[0] or 1, 1), facts[1], facts[2]
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(size, size)))[0]

    @F.pandas_udf("numbers binary, bits binary, along double, length double")
    def code(column: pd.Series) -> pd.DataFrame:
        numbers = np.zeros((len(column), size), np.int64)
        for row, values in zip(numbers, column):
            row[: len(values)] = np.floor(values * scale)
        codes = coded(numbers @ rotation)
        return pd.DataFrame({"numbers": [n.tobytes() for n in numbers], "bits": [b.tobytes() for b in codes.bits], "along": codes.along, "length": codes.length})

    groups, blocks = (max(1, ceil(n * size / numbers)) for n, numbers in ((n_rows, ROW_NUMBERS), (n_anchors, ANCHOR_NUMBERS)))
    rows = saved(rows.select("key", "label", "anchor", code("vector").alias("code"), F.xxhash64("key").alias("hash")).select("*", "code.*").drop("code"))
    each = rows.withColumns({"group": F.pmod("hash", F.lit(groups)).cast("int"), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}).drop("hash", "anchor")
    types = {field.name: field.dataType.simpleString() for field in rows.schema}

    def searched(anchors: DataFrame, same: bool, most: int) -> DataFrame:
        """The first ``most`` rows for each anchor and range, in ``rank`` order."""
        anchors = anchors.withColumns({"block": F.pmod("hash", F.lit(blocks)).cast("int"), "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
        pairs = each.groupBy("group", "block").cogroup(anchors.drop("hash").groupBy("group", "block"))
        schema = f"anchor {types['key']}, match {types['key']}, match_score long, key {types['key']}, score long"
        found = pairs.applyInPandas(best(size, rotation, same, most), schema)
        order = Window.partitionBy("anchor", "match").orderBy(F.desc("score"), "key")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    wanted = rows.where("anchor").select("key", "label", "numbers", "hash")
    anything = F.struct(F.lit(None).cast(types["key"]).alias("match"), F.lit(-(1 << 63)).alias("low"), F.lit((1 << 63) - 1).alias("high"))
    nearest = saved(searched(wanted.withColumn("ranges", F.array(anything)), True, positives).where("score >= 0"))
    low = F.ceil(F.col("score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    ranges = nearest.groupBy(F.col("anchor").alias("key")).agg(F.collect_list(F.struct(F.col("key").alias("match"), low.alias("low"), F.col("score").alias("high"))).alias("ranges"))
    found = searched(saved(wanted.join(ranges, "key")), False, negatives)
    return found.select(
        "anchor", F.col("match").alias("positive"), "rank", F.col("key").alias("negative"),
        F.col("match_score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
