"""Conversations as one ordered table of turns, and running totals along it.

A conversation can be as long as a third of the table. So nothing here works conversation by
conversation: the table is sorted as a whole and cut into parts of equal size, and a total is the one
inside the part plus what the parts before hold of the same conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.saved import saved

#: So many of a text's characters decide between which parts it falls; the whole text decides inside a part.
LEADING = 64
#: Digests that leave a Python worker at a time.
BATCH = 10_000


def in_order(turns: DataFrame, conversation: str, turn: str, role: str, text: str, values: Callable[[Column, Column], dict[str, Column]]) -> DataFrame:
    """(conversation, part, place, and what ``values`` makes of role and text) for every turn, stored.

    ``place`` ascends with conversation, turn (null first), role and text. A null role or text is empty.
    Rows without a conversation belong to none and are left out.
    """
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    order = ["conversation", "turn", "role"]
    rows = rows.repartitionByRange(*order, F.substring("text", 1, LEADING)).sortWithinPartitions(*order, "text")
    rows = rows.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    return saved(rows.select("conversation", "part", "place", *(v.alias(n) for n, v in values(F.col("role"), F.col("text")).items())))


def running(rows: DataFrame, sums: dict[str, Column] | None = None, xors: dict[str, Column] | None = None) -> DataFrame:
    """``rows`` with running totals along each conversation, this turn included: sums, or combined bits of hashes."""
    added = {name: (F.sum, Column.__add__, value) for name, value in (sums or {}).items()}
    added |= {name: (F.bit_xor, Column.bitwiseXOR, value) for name, value in (xors or {}).items()}
    rows = rows.withColumns({f"_{name}": value.cast("long") for name, (_, _, value) in added.items()})
    parts = rows.groupBy("conversation", "part").agg(*(total(f"_{name}").alias(f"_{name}") for name, (total, _, _) in added.items()))
    before = Window.partitionBy("conversation").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select(
        F.col("conversation").alias("_conversation"),
        F.col("part").alias("_part"),
        *(total(f"_{name}").over(before).alias(f"{name}_before") for name, (total, _, _) in added.items()),
    )
    # A part begins inside one conversation at most, so there are no more such rows than parts.
    earlier = F.broadcast(earlier.where(F.col(f"{next(iter(added))}_before").isNotNull()))
    inside = Window.partitionBy("conversation", "part").orderBy("place")
    rows = rows.withColumns({f"_{name}": total(f"_{name}").over(inside) for name, (total, _, _) in added.items()})
    rows = rows.join(earlier, (F.col("conversation") == F.col("_conversation")) & (F.col("part") == F.col("_part")), "left")
    rows = rows.withColumns({name: both(F.col(f"_{name}"), F.coalesce(f"{name}_before", F.lit(0))) for name, (_, both, _) in added.items()})
    return rows.drop("_conversation", "_part", *(f"_{name}" for name in added), *(f"{name}_before" for name in added))


def digests(rows: DataFrame, keys: list[str], order: str, texts: list[str], separator: str = "") -> DataFrame:
    """(keys, texts): for each group the SHA-256 of each text column's values, joined in ``order``.

    The rows of a group stream past one after the other; no task holds a group. A group with nothing but
    nulls in a column has the digest of the empty text there.
    """
    rows = rows.select(*keys, order, *texts)
    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keys), *(f"`{t}` string" for t in texts)])

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        found = ((*key, *digest(row[len(keys) + 1 :] for row in group)) for key, group in groupby(rows, lambda row: row[: len(keys)]))
        while some := list(islice(found, BATCH)):
            yield pd.DataFrame(some, columns=[*keys, *texts])

    def digest(rows: Iterator[tuple]) -> list[str]:
        states, begun = [hashlib.sha256() for _ in texts], [False] * len(texts)
        for row in rows:
            for n, value in enumerate(row):
                if value is not None:
                    states[n].update(((separator if begun[n] else "") + value).encode())
                    begun[n] = True
        return [state.hexdigest() for state in states]

    return rows.repartition(*keys).sortWithinPartitions(*keys, order).mapInPandas(hashed, schema)
