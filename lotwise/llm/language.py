"""Language identification by unigram pieces, summed over all ways to cut a word into them."""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.worker import release

WORD = re.compile(r"[^\W\d_]+")
#: Longer words are scored in parts of this length, so that probabilities stay within doubles.
LONGEST_WORD = 40
#: Labelled documents per language that are read for training, and rounds of re-estimation.
TRAINING_DOCUMENTS = 400
ROUNDS = 2
#: Share of a language's probability that is spread over everything its training text lacks.
UNSEEN = 1e-4
#: What a letter's probability is thought to be before training.
LETTER = 1 / 60
UNDETERMINED = "und"
#: Words whose scores a task remembers, and words that are looked up at a time.
KNOWN_WORDS, WORDS_AT_ONCE = 400_000, 100_000


def read_pieces(ranks_file: str) -> frozenset[str]:
    """The pieces of a public byte-level vocabulary that are letters only, in lower case."""
    lines = Path(ranks_file).read_bytes().splitlines()
    texts = (base64.b64decode(line.split()[0]).decode("utf-8", "ignore").strip().lower() for line in lines if line)
    return frozenset(t for t in texts if t.isalpha())


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


class Cuts:
    """All places where pieces fit into some words, for sums over every segmentation at once."""

    def __init__(self, words: list[str], places: dict[str, int], longest: int) -> None:
        found = [
            (row, start, end, place)
            for row, word in enumerate(words)
            for start in range(len(word))
            for end in range(start + 1, min(len(word), start + longest) + 1)
            if (place := places.get(word[start:end])) is not None
        ]
        self.lengths = np.array([len(w) for w in words])
        self.row, self.start, self.end, self.piece = np.array(found, np.int64).reshape(-1, 4).T

    def ahead(self, shares: np.ndarray, unseen: float, back: bool = False) -> np.ndarray:
        """[n, word, language]: summed probability of all segmentations of the first n letters (``back``: the last n)."""
        starts, ends = self.start, self.end
        if back:
            starts, ends = self.lengths[self.row] - ends, self.lengths[self.row] - starts
        order = np.argsort(ends, kind="stable")
        bounds = np.searchsorted(ends[order], np.arange(self.lengths.max() + 2))
        sums = np.ones((self.lengths.max() + 1, len(self.lengths), shares.shape[1]))
        for n in range(1, len(sums)):
            here = order[bounds[n] : bounds[n + 1]]
            parts = sums[starts[here], self.row[here]] * shares[self.piece[here]]
            for i in range(shares.shape[1]):
                sums[n, :, i] = sums[n - 1, :, i] * unseen + np.bincount(self.row[here], parts[:, i], len(self.lengths))
        return sums


@dataclass(frozen=True)
class LanguageModel:
    """Each piece's probability in every language; a letter outside all pieces has ``unseen``."""

    languages: list[str]
    places: dict[str, int]
    shares: np.ndarray
    unseen: float

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.places), default=0)

    def blocks(self, items: list) -> Iterator[list]:
        """So many words at a time that their sums take some 30 MB."""
        size = max(1, 4_000_000 // (LONGEST_WORD * max(1, len(self.languages))))
        return (items[n : n + size] for n in range(0, len(items), size))

    def scores(self, words: list[str]) -> np.ndarray:
        """[word, language]: log probability; zeros for a word without letters."""
        found = np.zeros((len(words), len(self.languages)))
        parts = [(n, w[i : i + LONGEST_WORD]) for n, w in enumerate(words) if any(map(str.isalpha, w)) for i in range(0, len(w), LONGEST_WORD)]
        for block in self.blocks(parts):
            rows, texts = map(list, zip(*block))
            cuts = Cuts(texts, self.places, self.longest)
            np.add.at(found, rows, np.log(cuts.ahead(self.shares, self.unseen)[cuts.lengths, np.arange(len(texts))]))
        return found

    def expected(self, counts: list[tuple[str, np.ndarray]]) -> np.ndarray:
        """[piece, language]: how often each piece is expected in words that occur so often."""
        found = np.zeros_like(self.shares)
        for block in self.blocks(counts):
            words, times = map(list, zip(*block))
            cuts = Cuts(words, self.places, self.longest)
            ahead, back = (cuts.ahead(self.shares, self.unseen, way) for way in (False, True))
            whole = ahead[cuts.lengths, np.arange(len(words))]
            after = back[cuts.lengths[cuts.row] - cuts.end, cuts.row]
            parts = ahead[cuts.start, cuts.row] * self.shares[cuts.piece] * after * (np.array(times) / whole)[cuts.row]
            np.add.at(found, cuts.piece, parts)
        return found


def trained(documents: DataFrame, text: str, language: str, order: str, ranks_file: str) -> LanguageModel:
    """A model of every language among ``documents``, whose pieces are those of a public vocabulary.

    It reads about TRAINING_DOCUMENTS documents of each language, spread by a hash of ``order``.
    Their distinct words are counted by Spark; the rounds of re-estimation pass over these counts
    in tasks, and bring home one number per piece and language.
    """
    labelled = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    shares = {row[0]: min(1.0, TRAINING_DOCUMENTS / row[1]) for row in labelled.groupBy(language).count().collect()}
    languages = sorted(shares)
    if not languages:
        return LanguageModel([], {}, np.empty((0, 0)), 1.0)
    place = F.xxhash64(order).bitwiseAND((1 << 30) - 1) / float(1 << 30)
    chosen = labelled.where(place < F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col(language)])
    chosen = chosen.select(F.col(language).alias("language"), F.col(text).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(
                (name, w[i : i + LONGEST_WORD]) for name, t in zip(batch["language"], batch["text"]) for w in words_of(t) for i in range(0, len(w), LONGEST_WORD)
            )
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["language", "word", "n"])

    counted = chosen.mapInPandas(count, "language string, word string, n long").groupBy("language", "word").agg(F.sum("n").alias("n"))
    counts = counted.repartition("word").persist()
    places = {piece: n for n, piece in enumerate(sorted(read_pieces(ranks_file)))}
    first = np.array([LETTER ** len(p) for p in places])
    model = LanguageModel(languages, places, np.repeat(first[:, None], len(languages), axis=1), UNSEEN * LETTER)
    for _ in range(ROUNDS):
        sent = documents.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            release()
            for batch in batches:
                names = pd.get_dummies(pd.Categorical(batch["language"], languages)).to_numpy(float)
                times = sent.value.expected(list(zip(batch["word"], names * batch[["n"]].to_numpy())))
                seen = np.flatnonzero(times.any(axis=1))
                yield pd.DataFrame({"piece": seen, "times": times[seen].tolist()})

        sums = [F.sum(F.col("times")[i]).alias(str(i)) for i in range(len(languages))]
        rows = np.array(counts.mapInPandas(expect, "piece int, times array<double>").groupBy("piece").agg(*sums).collect())
        sent.destroy()
        times = np.full_like(model.shares, 0.0)
        if len(rows):
            times[rows[:, 0].astype(int)] = rows[:, 1:]
        shares = times / np.maximum(times.sum(axis=0), 1) * (1 - UNSEEN) + UNSEEN / len(places)
        model = LanguageModel(languages, places, shares, UNSEEN * LETTER)
    counts.unpersist()
    return model


def identify(documents: DataFrame, model: LanguageModel) -> Callable[..., Column]:
    """A function of a text column that gives its language and the model's certainty of it, from 0 to 1.

    Every word of the text counts, whatever its length. A null text, one without letters, or a model without
    languages gives ``und`` with certainty 0.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def name(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        release()
        model = sent.value
        places: dict[str, int] = {}
        scores = np.zeros((KNOWN_WORDS + WORDS_AT_ONCE, len(model.languages)))

        def look_up(words: list[str]) -> np.ndarray:
            """Scores of some words, of which those not met before are worked out together."""
            if len(places) > KNOWN_WORDS:
                places.clear()
            new = [w for w in dict.fromkeys(words) if w not in places]
            scores[len(places) : len(places) + len(new)] = model.scores(new)
            places.update(zip(new, range(len(places), len(places) + len(new))))
            return scores[np.fromiter(map(places.__getitem__, words), np.int64, len(words))]

        for texts in batches:
            totals = np.zeros((len(texts), len(model.languages)))
            waiting: list[tuple[int, list[str]]] = []
            size = 0

            def add_up() -> None:
                found = look_up([w for _, words in waiting for w in words])
                starts = np.cumsum([0, *(len(words) for _, words in waiting[:-1])])
                np.add.at(totals, [n for n, _ in waiting], np.add.reduceat(found, starts))
                waiting.clear()

            for n, text in enumerate(texts):
                words = words_of(text)
                for i in range(0, len(words), WORDS_AT_ONCE):
                    part = words[i : i + WORDS_AT_ONCE]
                    if waiting and size + len(part) > WORDS_AT_ONCE:
                        add_up()
                        size = 0
                    waiting.append((n, part))
                    size += len(part)
            if waiting:
                add_up()
            if not model.languages or not len(texts):
                yield pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
                continue
            certain = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            known = totals.any(axis=1)
            names = np.where(known, np.array(model.languages, object)[totals.argmax(axis=1)], UNDETERMINED)
            yield pd.DataFrame({"lang": names, "score": np.where(known, certain, 0.0)})

    return F.pandas_udf(name, "lang string, score double")
