"""Encoding and token counts against the libraries that define them."""

import os
import random
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from lotwise.llm import encoding, prefix_bpe, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
MERGES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: white space of all kinds, contractions, digits of several scripts, signs beyond 16 bits.
TEXTS = [None, "", " ", "a \n\n b", "we're\x1cit's ½²٣ 漢字 ก็า 👩‍🔬𝒳", "x" * 5000, "the end <|endoftext|>ing", "same", "same"]


@cache
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=prefix_bpe.from_ranks(read(RANKS)).ids, special_tokens={})


def read(path):
    with open(path, "rb") as file:
        return file.read()


def test_ids_equal_the_librarys_and_decode_to_the_text(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    coded = rows.withColumn("ids", encoding.encode(RANKS)("text")).withColumn("data", encoding.decode(RANKS)("ids"))
    for row in coded.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library().encode_ordinary(row.text or "")
        assert bytes(row.data).decode() == (row.text or "")


def test_counts_equal_the_librarys(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    tokenizer = Tokenizer.from_file(MERGES)
    for row in rows.withColumn("n", token_counts.token_count(MERGES)("text")).collect():
        assert row.n == len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "text string")
    assert rows.select(encoding.encode(RANKS)("text"), token_counts.token_count(MERGES)("text")).collect() == []


def test_edits_give_the_ids_of_the_new_text():
    bpe, draw = prefix_bpe.from_ranks(read(RANKS)), random.Random(1)
    letters = "there's a 12\n .é"
    for _ in range(300):
        text = prefix_bpe.Encoded(bpe, "".join(draw.choices(letters, k=20)))
        for _ in range(4):
            start = draw.randint(0, len(text.text))
            text.replace(start, min(len(text.text), start + draw.randint(0, 4)), "".join(draw.choices(letters, k=draw.randint(0, 4))))
            assert list(text.ids) == library().encode_ordinary(text.text)


def test_every_prefix_has_its_own_count():
    bpe, tokenizer, draw = prefix_bpe.from_json(read(MERGES))[0], Tokenizer.from_file(MERGES), random.Random(2)
    for _ in range(200):
        text = "".join(draw.choices("thean'resl  \n1é.", k=14))
        counts = [len(tokenizer.encode(text[:n]).ids) for n in range(len(text) + 1)]
        budget = token_counts.Budget(bpe, text)
        assert [budget.tokens(n) for n in range(len(text) + 1)] == counts
        assert budget.longest(4) == max(n for n, count in enumerate(counts) if count <= 4)


def test_both_ways_in_one_pass(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    both = rows.select("text", encoding.encode(RANKS)("text").alias("ids"), encoding.encode_and_decode(RANKS)("text").alias("both"))
    for row in both.collect():
        assert row.both.ids == row.ids and bytes(row.both.decoded).decode() == (row.text or "")


def test_two_tokens_stay_apart_just_when_merging_leaves_them():
    bpe, draw = prefix_bpe.from_ranks(read(RANKS)), random.Random(3)
    tokens = sorted(t for t in bpe.ids if t.isalpha() and len(t) < 5)
    for _ in range(5000):
        left, right = draw.choices(tokens, k=2)
        merged = library()._encode_single_piece(left + right) if left + right not in bpe.ids else [bpe.ids[left + right]]
        assert bpe.stay_apart(bpe.ids[left] << 32 | bpe.ids[right]) == (merged == [bpe.ids[left], bpe.ids[right]])


def test_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(prefix_bpe, "REMEMBERED", 3)
    known = prefix_bpe.Remembered(len)
    assert [known["a" * n] for n in range(10)] == list(range(10)) and len(known) <= 3
    monkeypatch.setattr(prefix_bpe, "KNOWN_CHARACTERS", 10)
    bpe = prefix_bpe.from_ranks(read(RANKS))
    pieces = prefix_bpe.KnownPieces(bpe, bpe.piece)
    for n in range(1, 20):
        pieces.learn({"ab" * n})
        assert pieces["ab" * n] == bpe.piece(b"ab" * n) and len(pieces) < 5
