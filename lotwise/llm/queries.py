"""Each corpus operator over the tables of one folder, with its production parameters.

Every function takes (spark, folder of the Parquet tables) and returns one row per document,
vector or other item with the facts that tell whether the operator's work came out right.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import decontamination, encoding, fuzzy_lines, language, lm_scoring, near_vectors, pseudonyms, sharding, simhash, token_counts

#: Texts of more tokens than this don't fit the model's context.
CONTEXT_TOKENS = 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(documents: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, ids): token ids, and a digest of what they decode to."""
    both = encoding.encode_and_decode(tokenizer("byte_bpe_multi_50k.tiktoken"))
    return documents.select("doc_id", both("text").alias("found")).select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
        F.col("found.ids").alias("ids"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the text they decode to."""
    return encoded(table(spark, folder, "documents")).drop("ids")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, each with the corpus's mixture of sources."""
    documents = table(spark, folder, "documents")
    facts = {
        "size": F.coalesce(F.octet_length("text") + 1, F.lit(1)).cast("long"),
        "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary")),
    }
    placed = sharding.interleaved_shards(documents, 8, "doc_id", "source", facts=facts)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its component of near copies."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size and token count, and whether it exceeds the model's context."""
    count = token_counts.token_count(tokenizer("byte_bpe_50k.json"))
    sized = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = table(spark, folder, "documents").select("doc_id", sized, count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from four fifths of the labelled documents; the rest is held out."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.trained(documents.where(~held_out), "text", "lang", "doc_id", tokenizer("byte_bpe_multi_50k.tiktoken"))
    named = documents.select("doc_id", held_out.alias("held_out"), language.identify(documents, model)("text").alias("found"))
    return named.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is verbatim benchmark text, and from which items."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.contamination(documents, table(spark, folder, "benchmark"), "item_id", "text")
    items = F.array_sort(F.array_distinct(F.col("found.matches.item_id")))
    hit = F.array_distinct(F.flatten(F.transform("found.matches", lambda m: F.sequence(m.document_word, m.document_word + m.words - 1))))
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size(hit).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("found.matches") > 0).alias("contaminated"),
    )


def trusted_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's loss under a model of the documents labelled as good, less that under one of all documents.

    The lower the difference, the more a document reads like the good ones.
    """
    documents, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    # The labels grow with the corpus, so they are joined in the same way at every size.
    good = documents.join(labels.where("quality = 1").select("doc_id").hint("merge"), "doc_id", "left_semi")
    scored = lm_scoring.likeness(documents, "text", good)
    difference = F.col("target_loss") - F.col("background_loss")
    return scored.select("doc_id", "n_tokens", "target_loss", "background_loss", difference.alias("difference"))


def pseudonymised_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document's text with its private numbers, dates and addresses replaced by pseudonyms.

    Who knows the ``key`` can undo them, so there is no default: it is given here or in PSEUDONYM_KEY.
    """
    key = key or os.environ["PSEUDONYM_KEY"]
    masked = table(spark, folder, "documents").select("doc_id", pseudonyms.pseudonymised("text", key).alias("found"))
    return masked.select("doc_id", "found.text", "found.replaced")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near copies, and the one of them that stays."""
    found = near_vectors.near_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", 0.9)
    return found.select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that stand, or nearly stand, elsewhere as well."""
    return fuzzy_lines.without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"), "doc_id", "text")
