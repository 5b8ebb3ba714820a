"""How much more a text looks like trusted text than like the whole corpus, by cross-entropy difference."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.saved import saved, unused
from lotwise.llm.worker import release

#: A token is any character in lower case. It is judged after the ORDER - 1 before it, which fill one number.
ORDER, BITS = 4, 21
#: Stands before a text's first character.
START = (1 << BITS) - 1
#: An n-gram is common if it makes up at least one in so many of the corpus, so there are at most this many.
COMMON = 1_000_000
#: Characters that are worked on at a time.
BLOCK = 1_000_000


def characters(texts: Iterator[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(characters, row number of each) of some texts, a block at a time.

    A block holds whole texts or a part of a long one. ORDER - 1 more characters stand before each: starts, or the end of the part before.
    """
    parts, rows, size = [], [], 0
    for row, text in enumerate(texts):
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
        for n in range(0, len(points), BLOCK):
            before = np.concatenate([np.full(ORDER - 1, START, "<u4"), points[max(n - ORDER + 1, 0) : n]])[1 - ORDER :]
            parts += [before, points[n : n + BLOCK]]
            rows.append((row, len(parts[-1])))
            size += len(parts[-1])
            if size >= BLOCK:
                yield np.concatenate(parts), np.repeat(*np.transpose(rows))
                parts, rows, size = [], [], 0
    if parts:
        yield np.concatenate(parts), np.repeat(*np.transpose(rows))


def ngrams(texts: Iterator[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, hash, characters before, character) for every character of some texts, a block at a time."""
    for points, row in characters(texts):
        wide = points.astype(np.int64)
        before = sum(wide[n : len(wide) - ORDER + 1 + n] << BITS * (ORDER - 2 - n) for n in range(ORDER - 1))
        token = wide[ORDER - 1 :]
        # Between two texts, windows end on the starts of the next one.
        ends = np.cumsum(np.unique(row, return_counts=True)[1])[:-1]
        gaps = (ends + (ORDER - 1) * np.arange(len(ends)))[:, None] + np.arange(ORDER - 1)
        before, token = np.delete(before, gaps.ravel()), np.delete(token, gaps.ravel())
        mixed = (before * 0x9E3779B97F4A7C1 + token) * 0x2545F4914F6CDD1D
        yield row, mixed ^ (mixed >> 29), before, token


def counted_ngrams(texts: DataFrame) -> DataFrame:
    """(ngram, before, token, target, background): how often each n-gram stands in ``texts`` marked as trusted, and in the others."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        for batch in batches:
            trusted = batch["trusted"].to_numpy(bool)
            for row, ngram, before, token in ngrams(batch["text"]):
                which, distinct = pd.factorize(ngram)
                some = np.empty(len(distinct), np.int64)
                some[which] = np.arange(len(which))
                target = np.bincount(which, trusted[row]).astype(np.int64)
                yield pd.DataFrame({"ngram": distinct, "before": before[some], "token": token[some], "target": target, "background": np.bincount(which) - target})

    found = texts.mapInPandas(count, "ngram long, before long, token long, target long, background long")
    return found.groupBy("ngram", "before", "token").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))


def with_shares(counted: DataFrame, order: int) -> DataFrame:
    """(before, token, target_share, background_share): how likely each token is after the ``order`` - 1 characters before.

    Both models have the same vocabulary, all characters of any text, and the same smoothing: what a context has not
    shown yet gets as much weight as the context has different followers, and is shared out as after
    the next shorter context. Below the shortest one, all characters are equally likely.
    """
    context = F.col("before").bitwiseAND((1 << BITS * (order - 1)) - 1).alias("before")
    models = ("target", "background")
    seen = saved(counted.groupBy(context, "token").agg(*(F.sum(m).alias(m) for m in models)))
    kinds = [c for m in models for c in (F.sum(m).alias(f"{m}_n"), F.count_if(F.col(m) > 0).alias(f"{m}_kinds"))]
    known = seen.join(seen.groupBy("before").agg(F.count("*").alias("kinds"), *kinds), "before")
    if order > 1:
        shorter = with_shares(counted, order - 1).withColumnRenamed("before", "shorter")
        known = known.withColumn("shorter", F.col("before").bitwiseAND((1 << BITS * (order - 2)) - 1)).join(shorter, ["shorter", "token"])
    else:
        known = known.withColumns({f"{m}_share": 1 / F.col("kinds") for m in models})
    likely = {m: (F.col(m) + F.col(f"{m}_kinds") * F.col(f"{m}_share")) / (F.col(f"{m}_n") + F.col(f"{m}_kinds")) for m in models}
    shares = (F.when(F.col(f"{m}_n") > 0, likely[m]).otherwise(F.col(f"{m}_share")).alias(f"{m}_share") for m in models)
    return saved(known.select("before", "token", *shares))


def losses(counted: DataFrame) -> DataFrame:
    """(ngram, n, target, background): the nats that each n-gram's last character costs after the others, under both models."""
    costs = ((-F.log(f"{m}_share")).alias(m) for m in ("target", "background"))
    known = counted.select("ngram", "before", "token", F.col("background").alias("n")).join(with_shares(counted, ORDER), ["before", "token"])
    return known.select("ngram", "n", *costs)


def common_ngrams(costs: DataFrame) -> pd.DataFrame:
    """The losses of all common n-grams, by n-gram."""
    total = costs.agg(F.sum("n")).first()[0] or 0
    return costs.where(F.col("n") * COMMON >= total).select("ngram", "target", "background").toArrow().to_pandas().set_index("ngram")


def summed_up(texts: DataFrame, common: pd.DataFrame) -> DataFrame:
    """(key, tokens, target, background, rare) for every text: the sums over its common n-grams, and its other n-grams."""
    sent = texts.sparkSession.sparkContext.broadcast(common)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        known = sent.value
        for batch in batches:
            sums, rare = np.zeros((3, len(batch))), [[] for _ in range(len(batch))]
            for row, ngram, _, _ in ngrams(batch["text"]):
                at = known.index.get_indexer(ngram)
                hit = at >= 0
                sums[0] += np.bincount(row, minlength=len(batch))
                for n, model in enumerate(("target", "background"), 1):
                    sums[n] += np.bincount(row[hit], known[model].to_numpy()[at[hit]], len(batch))
                for owner, other in zip(row[~hit].tolist(), ngram[~hit].tolist()):
                    rare[owner].append(other)
            yield pd.DataFrame({"key": batch["key"], "tokens": sums[0].astype(np.int64), "target": sums[1], "background": sums[2], "rare": rare})

    return texts.mapInPandas(add, "key long, tokens long, target double, background double, rare array<long>")


def likeness(documents: DataFrame, text: str, trusted: DataFrame) -> DataFrame:
    """``documents`` with ``n_tokens``, and the mean loss per token under a model of the trusted texts and of all documents.

    ``trusted`` has the same column ``text``; its rows may be some of the documents or others. The lower ``target_loss`` is
    against ``background_loss``, the more a text reads like the trusted ones. Every character counts in the models, which
    are tables that grow with the corpus. A null or empty text has no tokens and null losses. Every row stays with
    all its columns; columns of these three names are replaced. Rows with equal texts have equal losses.

    Common n-grams have their losses sent to all tasks; they are at most COMMON. Only the
    others are joined with the table of losses, so no frequent n-gram ever gathers its rows in one place.
    """
    marked = [rows.select(F.col(text).alias("text"), F.lit(good).alias("trusted")) for rows, good in ((documents, False), (trusted, True))]
    costs = saved(losses(saved(counted_ngrams(marked[0].union(marked[1])))))
    parts = saved(summed_up(documents.select(F.xxhash64(text).alias("key"), F.col(text).alias("text")), common_ngrams(costs)))
    rare = parts.select("key", F.explode("rare").alias("ngram")).join(costs, "ngram")
    rows = parts.select("key", F.lit(1).alias("copies"), "tokens", "target", "background").union(
        rare.select("key", F.lit(0), F.lit(0), "target", "background")
    )
    sums = rows.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("copies", "tokens", "target", "background")))
    name = unused(documents, "_text_key")
    found = sums.select(
        F.col("key").alias(name),
        F.expr("tokens div copies").alias("n_tokens"),
        F.expr("target / nullif(tokens, 0)").alias("target_loss"),
        F.expr("background / nullif(tokens, 0)").alias("background_loss"),
    )
    # The hash is a column of its own, so that texts only move if the caller wants them.
    return documents.withColumn(name, F.xxhash64(text)).drop("n_tokens", "target_loss", "background_loss").join(found, name).drop(name)
