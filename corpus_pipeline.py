"""From raw documents to token ids for training.

Each stage takes what the one before has kept, and returns documents with the same columns; the
last one returns token ids. ``run`` stores every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import decontamination, fuzzy_lines, language, queries, simhash
from lotwise.llm.saved import saved, small, unused, written

#: A document whose language is less certain than this is rejected.
LEAST_CERTAIN = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents have; texts without letters go."""
    model = language.trained(docs, "text", "lang", "doc_id", queries.tokenizer("byte_bpe_multi_50k.tiktoken"))
    found = unused(docs, "_found")
    named = docs.withColumn(found, language.identify(docs, model)("text"))
    known = (F.col(found)["lang"] != language.UNDETERMINED) & (F.col(found)["score"] >= LEAST_CERTAIN)
    return named.where(known).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with lines that repeat across the corpus left in one place only."""
    removed = unused(docs, "_removed")
    cleaned = fuzzy_lines.without_repeated_lines(docs, "doc_id", "text", removed)
    length = F.when(F.col(removed) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id. Documents without an id all stay."""
    found = simhash.near_duplicates(docs, "doc_id", "text")
    kept = saved(found.where("doc_id = component").select("doc_id").distinct())
    named = docs.join(small(kept), "doc_id", "left_semi").select(*docs.columns)
    return named.union(docs.where("doc_id IS NULL"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = queries.table(spark, sf_dir, "benchmark")
    name = unused(docs, "_found")
    found = decontamination.contamination(docs, benchmark, "item_id", "text", name)
    return found.where(F.size(F.col(name)["matches"]) == 0).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return queries.encoded(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_documents),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), f"corpus-{n}")
    return docs
