"""Near-duplicate documents by SimHash fingerprints and pigeonring candidates."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components
from lotwise.llm.saved import saved

#: Words in a shingle, and fingerprint bits in which linked documents may differ.
SHINGLE_WORDS, MAX_BITS = 3, 2
#: The fingerprint's bits stand in a ring of this many segments.
SEGMENTS = 16
WIDTH = 64 // SEGMENTS
#: Some chain of so many segments has no difference: MAX_BITS / SEGMENTS * CHAIN is below one.
CHAIN = (SEGMENTS - 1) // MAX_BITS
#: Candidates are compared pair by pair up to this many fingerprints with the same chain.
CROWD = 200
#: Shingles hashed at a time, so that memory doesn't follow the length of a text.
BLOCK = 100_000


def simhash(text: str | None) -> int:
    """A text's fingerprint, as a signed 64-bit integer.

    A-Z are lower-cased and ASCII white space separates words. A bit is set if more than half of
    the shingles' hashes (XXH64, seed 42) have it. Fewer words than a shingle's are one shingle;
    a null text, or one without words, has the fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(SHINGLE_WORDS)))) if len(words) >= SHINGLE_WORDS else iter([b" ".join(words)])
    ones = np.zeros(64, np.int64)
    while len(hashes := np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, BLOCK)), "<u8")):
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([simhash(t) for t in texts], dtype="int64")


def turned(value: str, segment: int) -> Column:
    """The ring of bits, turned so that this segment comes first (lowest)."""
    bits = segment * WIDTH
    return F.shiftrightunsigned(value, bits).bitwiseOR(F.shiftleft(value, 64 - bits)) if bits else F.col(value)


def lowest(segments: int) -> Column:
    """A mask of the first segments of a turned ring."""
    return F.lit((1 << segments * WIDTH) - 1)


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints with at most MAX_BITS differing bits.

    ``prints`` has distinct fingerprints ``fp``, each with its ``node``. Around the ring of segments,
    some segment begins a chain in which every first part of it stays within its share of the
    allowed differences. So only fingerprints with an equal first part of CHAIN segments meet, and
    of those only pairs within the share of the longest part get the full comparison.

    Where very many share a chain, they link through the values that lie one bit beside them:
    two fingerprints share such a value just when they differ in at most two bits. That takes one
    row for each bit, however many they are.
    """
    chains = [F.struct(F.lit(i).alias("chain"), turned("fp", i).bitwiseAND(lowest(CHAIN)).alias("part")) for i in range(SEGMENTS)]
    keyed = prints.select("fp", "node", F.inline(F.array(*chains)))
    crowds = saved(keyed.groupBy("chain", "part").count().where(F.col("count") > CROWD).drop("count"))
    few = keyed.join(crowds, ["chain", "part"], "left_anti")
    a, b = (few.select("chain", "part", F.col("fp").alias(n + "_fp"), F.col("node").alias(n)) for n in "ab")
    pairs = a.join(b, ["chain", "part"]).where("a_fp < b_fp").withColumn("bits", F.expr("a_fp ^ b_fp"))
    shares = [(F.col("chain") == i) & (F.bit_count(turned("bits", i).bitwiseAND(lowest(SEGMENTS - 1))) <= MAX_BITS * (SEGMENTS - 1) // SEGMENTS) for i in range(SEGMENTS)]
    within_share = shares[0]
    for share in shares[1:]:
        within_share = within_share | share
    direct = pairs.where(within_share & (F.bit_count("bits") <= MAX_BITS)).select("a", "b")
    beside = F.explode(F.array(F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64))))
    through = keyed.join(crowds, ["chain", "part"], "left_semi").select("fp", "node").distinct().select("node", beside.alias("value"))
    hubs = through.groupBy("value").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    return direct.union(through.join(hubs, "value").select("node", "hub"))


def near_duplicates(documents: DataFrame, key: str, text: str) -> DataFrame:
    """(key, fingerprint, component) for every row; documents of one component are near copies.

    Fingerprints link at MAX_BITS or fewer differing bits, equal ones included, and ``component``
    is the smallest key reachable by links. Rows that share a key count as one document with
    several texts. An empty table gives an empty one; other columns are not read.
    """
    fingerprint = F.pandas_udf(fingerprints, "long")
    prints = saved(documents.select(F.col(key).alias("key"), fingerprint(text).alias("fp")))
    groups = saved(prints.groupBy("fp").agg(F.min("key").alias("node")))
    same_key = prints.join(groups, "fp").where("key <> node").groupBy("key").agg(F.min("node").alias("node"))
    links = near_links(groups).union(same_key.join(groups.select(F.col("node").alias("key")), "key").select("key", "node"))
    found = connected_components(links)
    placed = saved(groups.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component")))
    return prints.join(placed, "fp").select(F.col("key").alias(key), F.col("fp").alias("fingerprint"), "component")
