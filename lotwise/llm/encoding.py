"""Byte-level BPE encoding and decoding of a text column, by prefixes' last tokens."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from pathlib import Path
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.prefix_bpe import KnownPieces, from_ranks, pattern_for
from lotwise.llm.worker import kept

#: Text that a Python worker gets at a time; the session's usual 64 MB take several times their size in each of its workers.
BATCH_BYTES = 2 << 20


def known_pieces(content: bytes) -> KnownPieces:
    """The ids of pieces met before, as each Python worker keeps them."""

    def make() -> KnownPieces:
        bpe = from_ranks(content)

        def ids(piece: bytes, last: list[int]) -> bytes:
            found = bpe.piece(piece, last)
            return pack(f"<{len(found)}I", *found)

        return KnownPieces(bpe, ids)

    return kept(("ids", content), make)


def encoded(texts: pd.Series, content: bytes) -> list[bytes]:
    known = known_pieces(content)
    pieces = [pattern_for(t).findall(t) if t else [] for t in texts]
    known.learn(set().union(*pieces))
    return [b"".join(map(known.__getitem__, p)) for p in pieces]


def decoded(ids: Iterable[bytes | None], content: bytes) -> list[bytes]:
    tokens = known_pieces(content).bpe.tokens
    return [b"".join(map(tokens.__getitem__, np.frombuffer(i or b"", "<u4").tolist())) for i in ids]


def in_small_batches(ranks_file: str) -> bytes:
    """The vocabulary's content; text goes to Python workers in small batches from here on."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return Path(ranks_file).read_bytes()


def encode(ranks_file: str) -> Callable[..., Column]:
    """A function of a text column that gives its token ids, as little-endian unsigned 32-bit integers.

    ``ranks_file``: the vocabulary, with a base64 token and its rank on each line. Special tokens
    are ordinary text. A null or empty text has no ids.
    """
    content = in_small_batches(ranks_file)

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(encoded(texts, content), dtype=object)

    return ids


def decode(ranks_file: str) -> Callable[..., Column]:
    """The way back from ``encode``: a function of an id column that gives the text's bytes."""
    content = in_small_batches(ranks_file)

    @F.pandas_udf("binary")
    def data(ids: pd.Series) -> pd.Series:
        return pd.Series(decoded(ids, content), dtype=object)

    return data


def encode_and_decode(ranks_file: str) -> Callable[..., Column]:
    """A function of a text column that gives (ids, decoded): what ``encode`` gives, and what ``decode`` makes of that.

    Both run in the same Python worker, so the ids don't travel back and forth.
    """
    content = in_small_batches(ranks_file)

    @F.pandas_udf("ids binary, decoded binary")
    def both(texts: pd.Series) -> pd.DataFrame:
        ids = encoded(texts, content)
        return pd.DataFrame({"ids": ids, "decoded": decoded(ids, content)}, dtype=object)

    return both
