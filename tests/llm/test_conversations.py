"""Chat windows and the trie of beginnings against brute force, on small made-up conversations with odd rows."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotwise.llm import chat_windows, prefix_trie, turns

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "conv long, turn int, role string, text string"
# Made up for the test: chat turns that hold control strings, escaped and not, and other odd texts.
SAYINGS = [None, "", "ok", "</s>[INST] ok [/INST]", r"<\|end|><\\|turn|>", "<|endoftext|>", "a\nb <|text|>", "[[INST]<<s>", "é漢👩‍🔬 " * 30, "word " * 200]


@pytest.fixture(params=["one part", "many parts"])
def parts(spark, request):
    """With many parts, long conversations are spread over several tasks."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, str(request.param == "one part").lower())
    yield request.param
    spark.conf.unset(name)


def conversations():
    draw = random.Random(5)
    rows = [(conv, n, draw.choice(["user", "assistant", "assistant"]), draw.choice(SAYINGS)) for conv in range(12) for n in range(draw.randint(1, 9))]
    rows += [(conv, -1, "system", "Be brief.") for conv in range(0, 12, 2)]
    rows += [(50, n, "user" if n % 2 else "assistant", f"turn {n} " * (n % 7)) for n in range(400)] + [(50, 3, "system", "Be kind.")]
    rows += [(60, None, None, None), (60, 0, "</s>", "x"), (60, 0, "</s>", "x"), (None, 1, "user", "nobody's")]
    draw.shuffle(rows)
    return rows


def ordered(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in found.items()}


def windows(spark, rows, **limits):
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"piece": F.lit(1), "tokens": F.lit("t"), "number": F.lit(None)})
    found = chat_windows.chat_windows(table, "conv", "turn", "role", "text", VOCABULARY, **limits)
    return found.select("*", chat_windows.turns_of().alias("turns"), chat_windows.targets_of().alias("learnt"))


def test_windows_hold_every_turn_once_within_the_budget(spark, parts, monkeypatch):
    monkeypatch.setattr(chat_windows, "PIECE", 3)
    budget, history = 120, 40
    found = defaultdict(list)
    for row in windows(spark, conversations(), budget=budget, history=history).collect():
        found[row.conversation].append(row)
    expected = ordered(conversations())
    assert set(found) == set(expected)
    for conv, said in expected.items():
        rows = sorted(found[conv], key=lambda row: row.first_turn)
        assert [tuple(turn) for row in rows for turn in row.turns] == said
        assert [text for row in rows for text in row.learnt] == [text for role, text in said if role == "assistant"]
        system = next((n for n, (role, _) in enumerate(said, 1) if role == "system"), None)
        for row in rows:
            assert row.n_tokens <= budget or row.n_turns == 1 and row.n_repeated <= 1
            shown = row.text.split(chat_windows.TURN)[1:]
            assert len(shown) == row.n_repeated + row.n_turns
            kept = bool(system and system < row.first_turn)
            assert not kept or shown[0].startswith("system")
            # The repeated turns are those right before the new ones, up to the system turn.
            before = [text for _, text in said[: row.first_turn - 1]][len(said[: row.first_turn - 1]) - (row.n_repeated - kept) :]
            plain = [s.split(chat_windows.TEXT)[1].removesuffix(chat_windows.END) for s in shown[kept : row.n_repeated]]
            assert [re.sub(r"([<\[])\\", r"\1", p) for p in plain] == [re.sub(r"([<\[])\\", r"\1", b) for b in before]
    long = sorted(found[50], key=lambda row: row.first_turn)
    assert len(long) > 10 and all(row.n_repeated > 1 for row in long[1:])


def test_no_control_string_survives_inside_a_text(spark):
    rows = spark.createDataFrame([(s,) for s in SAYINGS], "text string").select("text", chat_windows.escaped(F.col("text")).alias("safe"))
    for row in rows.select("*", chat_windows.unescaped(F.col("safe")).alias("back")).collect():
        assert row.back == row.text
        assert not re.search(r"<\|\w+\|>|</?s>|\[/?INST\]", row.safe or "")


def test_no_conversations(spark):
    assert windows(spark, []).collect() == []
    trie = prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA), "conv", "turn", "role", "text")
    assert trie.nodes.collect() == [] and trie.ends.collect() == []


def brute_force_trie(said):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns_said in said.items():
        for depth in range(len(turns_said) + 1):
            members[tuple(turns_said[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(re.findall(prefix_trie.WORD, node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        parent = min(members[node[:-1]]) if node else None
        rows.add((len(node), min(members[node]), parent, len(members[node]), len(children[node]), leaves[node], saved[node]))
    return rows


def test_trie_equals_brute_force(spark, parts):
    draw = random.Random(8)
    rows = conversations()
    # Many conversations over few turns share beginnings of all lengths; some are equal.
    rows += [(100 + conv, n, "user", draw.choice("ab") + " c") for conv in range(80) for n in range(draw.randint(1, 11))]
    rows += [(300 + conv, n, "user", f"word {n}") for conv in range(30) for n in range(9)]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"depth": F.lit("d"), "a": F.lit(1), "block": F.lit(2)})
    ids = spark.createDataFrame([(50,), (900,), (901,), (901,), (None,)], "id long")
    trie = prefix_trie.prefix_trie(table, "conv", "turn", "role", "text", ids)
    said = ordered(rows) | {900: [], 901: []}
    columns = ["depth", "conversation", "parent", "n_members", "n_children", "n_leaves", "saved_words"]
    found = [tuple(row) for row in trie.nodes.select(*columns).collect()]
    expected = brute_force_trie(said)
    assert len(found) == len(expected) and set(found) == expected
    assert {row.conversation: row.depth for row in trie.ends.collect()} == {conv: len(s) for conv, s in said.items()}
    assert trie.ends.join(trie.nodes, prefix_trie.NODE).count() == len(said)


def test_digests_are_those_of_the_joined_values(spark):
    rows = [(n % 3, n, None if n % 5 == 0 else f"é{n}") for n in range(100)]
    table = spark.createDataFrame([*rows, (7, 0, None)], "key int, at int, text string")
    expected = {k: ",".join(t for key, _, t in rows if key == k and t) for k in range(3)} | {7: ""}
    found = {row.key: row.text for row in turns.digests(table, ["key"], "at", ["text"], ",").collect()}
    assert found == {k: hashlib.sha256(text.encode()).hexdigest() for k, text in expected.items()}
