"""Benchmark passages in training texts, found by suffix arrays over the training words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.saved import unused

#: Words that must match in a row; a shorter item must match as a whole.
WINDOW = 10
#: Benchmark words that are sent to the tasks at a time, and training words that share a suffix array.
TEST_WORDS, SHARD_WORDS = 5_000_000, 2_000_000

#: Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

MATCHES = "n_words long, matches array<struct<item_id: string, document_word: long, item_word: long, words: long>>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


@dataclass(frozen=True)
class TestSuffixes:
    """Every suffix of the test items that can hold a match; word numbers start at 1, and 0 ends an item."""

    vocabulary: dict[bytes, int]
    items: list[str | None]
    words: np.ndarray
    start: np.ndarray
    item: np.ndarray
    item_start: np.ndarray
    needed: np.ndarray


def suffixes(items: list[tuple[str | None, list[bytes]]]) -> TestSuffixes:
    vocabulary: dict[bytes, int] = {}
    words, found = [0], []
    for n, (_, texts) in enumerate(items):
        needed = min(WINDOW, len(texts))
        found += [(len(words) + i, n, len(words), needed) for i in range(len(texts) - needed + 1) if needed]
        words += [vocabulary.setdefault(w, len(vocabulary) + 1) for w in texts] + [0]
    start, item, item_start, needed = np.array(found, np.int64).reshape(-1, 4).T
    return TestSuffixes(vocabulary, [name for name, _ in items], np.array(words, ">u4"), start, item, item_start, needed)


def sort_keys(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first WINDOW words of each suffix, as strings of bytes that sort like the words' numbers."""
    padded = np.concatenate([words, np.zeros(WINDOW, ">u4")])
    return padded[starts[:, None] + np.arange(WINDOW)].view(f"S{4 * WINDOW}")[:, 0]


def longest_matches(shard: np.ndarray, test: TestSuffixes) -> np.ndarray:
    """(position in the shard, test suffix, words) of every longest verbatim match.

    ``shard`` has the training words' numbers, 0 for a word that no item has and between texts. The
    suffix array only holds suffixes that begin with enough known words. Each test suffix finds the
    range of those that agree with it by two binary searches; matches are then followed to their
    end, and those that go on to the left are left to the suffix before.
    """
    gaps = np.flatnonzero(np.append(shard, 0) == 0)
    known = gaps[np.searchsorted(gaps, np.arange(len(shard)))] - np.arange(len(shard))
    starts = np.flatnonzero(known >= test.needed.min(initial=WINDOW))
    keys = sort_keys(shard, starts)
    order = np.argsort(keys, kind="stable")
    array, keys = starts[order], keys[order]
    wanted = sort_keys(test.words, test.start)
    above = wanted.copy().view(np.uint8).reshape(-1, 4 * WINDOW)
    wanted_bytes = above.copy()
    beyond = np.arange(4 * WINDOW) >= 4 * test.needed[:, None]
    wanted_bytes[beyond], above[beyond] = 0, 255
    low = np.searchsorted(keys, wanted_bytes.view(f"S{4 * WINDOW}")[:, 0])
    high = np.searchsorted(keys, above.view(f"S{4 * WINDOW}")[:, 0], side="right")
    suffix = np.repeat(np.arange(len(low)), high - low)
    place = array[np.arange(len(suffix)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[suffix]]
    words, at = np.append(shard, 0), test.start[suffix]
    first = (place == 0) | (words[place - 1] != test.words[at - 1]) | (test.words[at - 1] == 0)
    suffix, place, at = suffix[first], place[first], at[first]
    length = test.needed[suffix].copy()
    longer = np.arange(len(length))
    while len(longer):
        there, here = test.words[at[longer] + length[longer]], words[place[longer] + length[longer]]
        longer = longer[(there == here) & (there != 0)]
        length[longer] += 1
    return np.stack([place, suffix, length], axis=1)


def find_matches(benchmark: DataFrame, key: str, text: str) -> list[Callable[..., Column]]:
    """Functions of a training text column that give its number of words and all benchmark passages in it.

    A passage is a longest run of at least WINDOW words, or of all words of a shorter item, that text and
    item share. Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z. One
    function covers some five million benchmark words; nearly every benchmark needs one alone.
    A null text has no words, and an item without words matches nothing.
    """
    context = benchmark.sparkSession.sparkContext
    blocks, block, size = [], [], 0
    for name, content in benchmark.select(F.col(key).cast("string"), text).toLocalIterator():
        block.append((name, words_of(content)))
        size += len(block[-1][1])
        if size > TEST_WORDS:
            blocks.append(context.broadcast(suffixes(block)))
            block, size = [], 0
    blocks.append(context.broadcast(suffixes(block)))

    def function(sent) -> Callable[..., Column]:
        def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            test = sent.value
            number = test.vocabulary.get
            for texts in batches:
                counts, found = [], [[] for _ in texts]
                parts, starts, size = [], [], 0

                def search() -> None:
                    shard = np.concatenate([*parts, np.zeros(1, ">u4")])
                    begins = np.array([s for s, _ in starts])
                    for place, suffix, length in longest_matches(shard, test).tolist():
                        begin, row = starts[np.searchsorted(begins, place, side="right") - 1]
                        item_word = int(test.start[suffix] - test.item_start[suffix])
                        found[row].append((test.items[test.item[suffix]], place - begin, item_word, length))

                for row, content in enumerate(texts):
                    words = words_of(content)
                    counts.append(len(words))
                    starts.append((size, row))
                    parts += [np.fromiter((number(w, 0) for w in words), ">u4", len(words)), np.zeros(1, ">u4")]
                    size += len(words) + 1
                    if size > SHARD_WORDS:
                        search()
                        parts, starts, size = [], [], 0
                if starts:
                    search()
                names = ("item_id", "document_word", "item_word", "words")
                yield pd.DataFrame({"n_words": counts, "matches": [[dict(zip(names, m)) for m in sorted(ms, key=str)] for ms in found]})

        return F.pandas_udf(match, MATCHES)

    return [function(sent) for sent in blocks]


def contamination(documents: DataFrame, benchmark: DataFrame, key: str, text: str, name: str = "found") -> DataFrame:
    """``documents`` with one more column: the words of their ``text`` and the benchmark passages in it.

    ``benchmark`` has the columns ``key`` and ``text``. Every row of ``documents`` stays, with all its columns.
    """
    found = find_matches(benchmark, key, text)
    parts = [unused(documents, f"_{name}_{n}") for n in range(len(found))]
    searched = documents
    for part, function in zip(parts, found):
        searched = searched.withColumn(part, function(text))
    matches = F.flatten(F.array(*(F.col(p)["matches"] for p in parts)))
    both = F.struct(F.col(parts[0])["n_words"].alias("n_words"), matches.alias("matches"))
    return searched.withColumn(name, both).drop(*parts)
