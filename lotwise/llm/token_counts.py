"""Exact token counts of texts and of all their prefixes, without encoding them again."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.llm.encoding import in_small_batches
from lotwise.llm.prefix_bpe import KnownPieces, PrefixBpe, from_json, pattern_for
from lotwise.llm.worker import kept


def vocabulary(content: bytes) -> tuple[re.Pattern[str], KnownPieces]:
    """The vocabulary's special strings, and the counts of pieces met before, as each worker keeps them."""

    def make() -> tuple[re.Pattern[str], KnownPieces]:
        bpe, special = from_json(content)
        strings = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        return strings, KnownPieces(bpe, lambda piece, last: bpe.prefix_counts(piece, last)[-1])

    return kept(("counts", content), make)


def token_count(vocabulary_file: str) -> Callable[..., Column]:
    """A function of a text column that gives its number of tokens.

    ``vocabulary_file``: a byte-level BPE vocabulary with its merges, as JSON. Its special strings
    count as one token wherever a text holds them. A null or empty text has none.
    """
    content = in_small_batches(vocabulary_file)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        special, known = vocabulary(content)
        for texts in batches:
            parts = [special.split(t or "") for t in texts]
            pieces = [[piece for p in ps for piece in pattern_for(p).findall(p)] for ps in parts]
            known.learn(set().union(*pieces))
            yield pd.Series([len(ps) - 1 + sum(map(known.__getitem__, found)) for ps, found in zip(parts, pieces)], dtype="int64")

    return tokens


class Budget:
    """Truncation and budget questions about one text without special strings."""

    def __init__(self, bpe: PrefixBpe, text: str) -> None:
        self.bpe, self.text, self.starts, self.before = bpe, text, [0], [0]
        self.tables: list[list[int]] = []
        for match in pattern_for(text).finditer(text):
            self.tables.append(bpe.prefix_counts(match[0].encode()))
            self.starts.append(match.end())
            self.before.append(self.before[-1] + self.tables[-1][-1])

    def tokens(self, characters: int) -> int:
        """How many tokens the text's first ``characters`` characters have when encoded alone."""
        n = bisect_right(self.starts, characters) - 1
        if self.starts[n] == characters and not self.text[characters - 1 : characters].isspace():
            return self.before[n]
        while n and not self.text[self.starts[n] : characters].strip():
            n -= 1  # white space at the end joins the white space before it
        cut = self.text[self.starts[n] : characters]
        pieces = [m[0] for m in pattern_for(cut).finditer(cut)]
        if len(pieces) == 1 and len(cut.encode()) < len(self.tables[n]):
            return self.before[n] + self.tables[n][len(cut.encode())]
        return self.before[n] + sum(self.bpe.prefix_counts(p.encode())[-1] for p in pieces)

    def longest(self, tokens: int) -> int:
        """The most characters from the start that fit into ``tokens`` tokens."""
        over = bisect_right(self.before, tokens)
        end = self.starts[min(over + 1, len(self.starts) - 1)]  # a beginning of a piece can need more than all of it
        while self.tokens(end) > tokens:
            end -= 1
        return end
