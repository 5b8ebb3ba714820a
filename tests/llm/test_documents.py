"""Operators on documents against brute force, on small made-up corpora with odd rows."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from math import log

import pytest
from pyspark.sql import functions as F

from lotwise.llm import components, decontamination, fuzzy_lines, language, lm_scoring, near_vectors, pseudonyms, saved, sharding, simhash

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# Names that the operators use inside, as columns of the input.
CLASHING = {"key": "k", "component": "c", "_dropped": "d", "place": "p", "rank": "r"}


def table(spark, texts, schema="doc_id long, text string"):
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], schema)
    return rows.withColumns({name: F.lit(value) for name, value in CLASHING.items()})


def groups(pairs, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("shape", ["path", "star", "random", "none"])
def test_components(spark, shape):
    draw = random.Random(3)
    pairs = {
        "path": [(n, n + 1) for n in range(60)],
        "star": [(70, n) for n in range(60)],
        "random": [(draw.randint(0, 80), draw.randint(0, 80)) for _ in range(50)] + [(5, 5), (None, 6)],
        "none": [],
    }[shape]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    real = [(a, b) for a, b in pairs if a is not None and a != b]
    expected = groups(real, {n for p in real for n in p})
    assert found == expected


def test_shards_have_equal_sizes_and_the_same_mixture(spark):
    sources = [None if n % 10 == 9 else "big" if n % 3 else "small" for n in range(500)]
    placed = sharding.interleaved_shards(table(spark, sources, "doc_id long, source string"), 7, "doc_id", "source").collect()
    assert sorted(r.doc_id for r in placed) == list(range(500))
    for shard in range(7):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    for source in (None, "big", "small"):
        counts = [sum(r.shard == s and r.source == source for r in placed) for s in range(7)]
        assert max(counts) - min(counts) <= 2
    assert sharding.interleaved_shards(table(spark, [], "doc_id long, source string"), 7, "doc_id", "source").collect() == []


@pytest.mark.parametrize("crowd", [200, 2])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    draw = random.Random(4)
    base = [" ".join(draw.choices("abcdefghijklmnop", k=300)) for _ in range(6)]
    texts = [None, "", " \t", "two words", "TWO words", *base]
    texts += [" ".join(w if draw.random() > 0.01 else "x" for w in draw.choice(base).split()) for _ in range(60)]
    rows = simhash.near_duplicates(table(spark, texts), "doc_id", "text").collect()
    prints = {r.doc_id: simhash.simhash(texts[r.doc_id]) for r in rows}
    pairs = [(a, b) for a in prints for b in prints if a < b and ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2]
    assert {r.doc_id: r.component for r in rows} == groups(pairs, prints) and len(rows) == len(texts)
    assert {r.doc_id: r.fingerprint for r in rows} == prints


def test_repeated_and_nearly_repeated_lines_stay_once(spark):
    draw = random.Random(5)
    long = " ".join("".join(draw.choices("aeioustrn", k=7)) for _ in range(40))
    near = long.replace(long.split()[20], "changed")
    texts = [f"one\n{long}\n\n", None, "", "one", f"two\n{near}\n\n--", "one\none\nthree"]
    found = fuzzy_lines.without_repeated_lines(table(spark, texts), "doc_id", "text")
    assert found.columns == [*table(spark, []).columns, "lines_removed"]
    assert [r.text for r in found.orderBy("doc_id").collect()] == [texts[0], None, "", "", "two\n\n--", "three"]
    assert fuzzy_lines.without_repeated_lines(table(spark, []), "doc_id", "text").collect() == []


def test_documents_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "head\nfoo line"), (1, "top\nunique text"), (2, "foo line"), (None, "nobody\nfoo line"), (None, "alone")]
    found = fuzzy_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    lines = [line for r in found for line in r.text.split("\n") if line]
    assert sorted(lines) == ["alone", "foo line", "head", "nobody", "top", "unique text"] and len(found) == 5


def test_lines_are_compared_to_their_last_character(spark):
    draw = random.Random(9)
    digits = "".join(draw.choices("0123456789abcdef", k=80))
    fields = [str(draw.randint(1000, 9999999)) for _ in range(60)]
    different = ["Source: https://www.example.com/a", "Source: https://www.example.com/b", f"file {digits}", f"file {digits[:40]}{digits[:40]}"]
    alike = [",".join(fields), ",".join([*fields[:30], "changed", *fields[31:]]), digits * 3, digits * 2 + "0" + digits, "word", " word"]
    found = fuzzy_lines.without_repeated_lines(table(spark, [*different, *alike]), "doc_id", "text")
    assert [r.text for r in found.orderBy("doc_id").collect()] == [*different, alike[0], "", alike[2], "", "word", ""]


def test_every_long_word_is_in_a_long_stretch():
    words = ["a" * 16, "b" * 15, "дом" * 6, "猫が" * 9, "x", "é" * 20]
    lines = [f"{before}{word}{after}" for word in words for before in ("", " ", "-", "x.", "\u00a0", "of ") for after in ("", ",", " y")]
    # Java and Python read these patterns alike.
    long = [line for line in lines if re.search(fuzzy_lines.LONG_WORD, line)]
    assert 0 < len(long) < len(lines) and all(re.search(fuzzy_lines.LONG_STRETCH, " " + line) for line in long)
    assert not re.search(fuzzy_lines.LONG_STRETCH, " only short words, as in most lines")


def test_near_copies_are_found_among_lines_with_a_common_passage(spark):
    draw = random.Random(10)
    words = lambda n: " ".join("".join(draw.choices("aeioustrn", k=7)) for _ in range(n))
    passage = words(60)
    lines = [f"{passage} {words(20)}" for _ in range(16)]
    copies = [f"{line} {words(1)}" for line in lines]
    found = fuzzy_lines.without_repeated_lines(table(spark, [*lines, *copies]), "doc_id", "text")
    assert [r.text for r in found.orderBy("doc_id").collect()] == [*lines, *[""] * len(copies)]


def test_only_few_numbers_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(saved, "SMALL", 10)
    rows = saved.saved(spark.createDataFrame([(1, list(range(5))), (2, list(range(5)))], "key long, dropped array<int>"))
    hinted = lambda frame: "broadcast" in frame._jdf.queryExecution().logical().toString()
    assert hinted(saved.small(rows)) and not hinted(saved.small(rows, "dropped"))
    assert hinted(saved.small(rows.where("key = 1"), "dropped")) and hinted(saved.small(rows.where("false"), "dropped"))


def test_benchmark_passages_equal_a_search_for_every_window(spark):
    draw = random.Random(6)
    items = [" ".join(draw.choices("abcd", k=n)) for n in (30, 12, 10, 10, 4, 0)] + [None]
    texts = [" ".join(draw.choices("abcd", k=draw.randint(0, 400))) for _ in range(40)] + [None, "", f"X, {items[0].upper()}! z {items[1]}"]
    found = decontamination.contamination(table(spark, texts), table(spark, items), "doc_id", "text").collect()
    word = re.compile(r"[a-z0-9]+")
    for row in found:
        words, hit, sources = word.findall((row.text or "").lower()), set(), set()
        for n, item in enumerate(items):
            wanted = word.findall((item or "").lower())
            size = min(10, len(wanted))
            windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    sources.add(str(n))
        assert row.found.n_words == len(words)
        assert {p for m in row.found.matches for p in range(m.document_word, m.document_word + m.words)} == hit
        assert {m.item_id for m in row.found.matches} == sources


def test_languages_of_held_out_documents(spark):
    draw = random.Random(7)
    words = {"en": "the of and with nation thing there".split(), "es": "el los ciones que mente las una".split()}
    texts = [(n, " ".join(draw.choices(words[name], k=30)), name) for n in range(80) for name in [draw.choice(["en", "es"])]]
    rows = spark.createDataFrame([*texts, (80, None, "en"), (81, "12 !?", None), (82, "", None)], "doc_id long, text string, lang string")
    model = language.trained(rows.where("doc_id < 40"), "text", "lang", "doc_id", RANKS)
    found = {r.doc_id: r.found for r in rows.select("doc_id", language.identify(rows, model)("text").alias("found")).collect()}
    assert all(found[n].lang == name for n, _, name in texts[40:])
    assert [found[n] for n in (80, 81, 82)] == [("und", 0.0)] * 3
    nothing = language.trained(rows.where("false"), "text", "lang", "doc_id", RANKS)
    assert rows.select(language.identify(rows, nothing)("text").alias("found")).first().found.lang == "und"


def test_all_segmentations_are_summed():
    model = language.LanguageModel(["x"], {"a": 0, "b": 1, "ab": 2}, language.np.array([[0.5], [0.3], [0.2]]), 0.0)
    assert language.np.exp(model.scores(["ab"]))[0, 0] == pytest.approx(0.5 * 0.3 + 0.2)


def brute_force_losses(texts, trusted):
    """Mean losses of every text by plain dictionaries of counts after up to three characters."""
    texts = [(t or "").lower() for t in texts]
    vocabulary = set("".join(texts))
    means = []
    for chosen in (trusted, [True] * len(texts)):
        after = defaultdict(Counter)
        for text, use in zip(texts, chosen):
            for n, token in enumerate(text if use else "", 3):
                for size in range(4):
                    after[("^^^" + text)[n - size : n]][token] += 1

        def share(before, token):
            shorter = share(before[1:], token) if before else 1 / len(vocabulary)
            seen = after.get(before, Counter())
            return (seen[token] + len(seen) * shorter) / (seen.total() + len(seen)) if seen else shorter

        means.append([sum(-log(share(("^^^" + t)[n : n + 3], c)) for n, c in enumerate(t)) / len(t) if t else None for t in texts])
    return list(zip(map(len, texts), *means))


@pytest.mark.parametrize("common, block", [(1_000_000, 1_000_000), (50, 7), (0, 50)])
@pytest.mark.parametrize("some_trusted", [True, False])
def test_losses_equal_a_brute_force_model(spark, monkeypatch, common, block, some_trusted):
    monkeypatch.setattr(lm_scoring, "COMMON", common)
    monkeypatch.setattr(lm_scoring, "BLOCK", block)
    draw = random.Random(11)
    texts = [" ".join(draw.choices(["the", "The", "cat", "sat,", "дом", "был", "猫が好き", "x1"], k=draw.randint(1, 60))) for _ in range(30)]
    texts += [None, "", " \n", "once", texts[0], texts[0], "the " * 500]
    trusted = [some_trusted and n % 3 == 0 for n in range(len(texts))]
    rows = table(spark, texts)
    good = rows.where((F.col("doc_id") % 3 == 0) & F.lit(some_trusted))
    scored = lm_scoring.likeness(rows, "text", good).orderBy("doc_id").collect()
    assert len(scored) == len(texts)
    for row, expected in zip(scored, brute_force_losses(texts, trusted)):
        found = (row.n_tokens, row.target_loss, row.background_loss)
        assert found == (expected if not row.n_tokens else pytest.approx(expected, rel=1e-5))
    assert lm_scoring.likeness(rows.where("false"), "text", good.where("false")).collect() == []


def test_texts_in_any_script_score_by_their_content(spark):
    texts = ["good words here " * 50] * 5 + ["дом был пуст " * 9] * 2 + ["ъъъ ъъъ ъъъ " * 9, "zzz qqq xxx " * 50]
    rows = table(spark, texts)
    gap = {r.doc_id: r.target_loss - r.background_loss for r in lm_scoring.likeness(rows, "text", rows.where("doc_id IN (0, 5)")).collect()}
    assert max(gap[4], gap[6]) < 0.1 and min(gap[7], gap[8]) > 0.5


def test_links_between_vectors_equal_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    draw = language.np.random.default_rng(8)
    base = draw.normal(size=(30, 32))
    points = language.np.concatenate([base, base[:10] + 0.05 * draw.normal(size=(10, 32)), base[:1] + 0.05 * draw.normal(size=(40, 32)), base[:5]])
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0]]
    rows = spark.createDataFrame([(n, v) for n, v in enumerate([*points.tolist(), *odd])], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_vectors.near_vectors(rows, "vec_id", "embedding").collect()}
    units = points / language.np.linalg.norm(points, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    pairs = [(a, b) for a, b in zip(*map(language.np.ndarray.tolist, linked.nonzero())) if a < b]
    assert sum(found[n].links for n in range(len(points))) >= 0.98 * 2 * len(pairs)
    assert all(found[n].links <= linked[n].sum() - 1 for n in range(len(points)))
    assert {n: found[n].component for n in range(len(points))} == groups(pairs, range(len(points)))
    assert all(found[n].links == 0 and found[n].component == n for n in range(len(points), len(found)))


def test_private_values_keep_their_format(spark):
    # Made up for the test: card numbers with right and wrong check digits, addresses, phone numbers and dates.
    text = "4111111111111111, 4111111111111112; 10.0.0.255. 10.0.0.256 +1 (555) 123-4567 on 2024-02-29, 2023-02-29 me@mail.example.org"
    rows = table(spark, [text, text + " again", "plain 12", "", None])
    found = [r.f for r in rows.select("doc_id", pseudonyms.pseudonymised("text", "k").alias("f")).orderBy("doc_id").collect()]
    assert found[0].replaced == 5 and found[1].text == found[0].text + " again"
    assert re.sub(r"\d", "9", found[0].text.split(" me")[0].split(" id")[0])[:35] == re.sub(r"\d", "9", text)[:35]
    for kept in ("4111111111111112", "10.0.0.256", "2023-02-29"):
        assert kept in found[0].text
    for gone in ("4111111111111111", "10.0.0.255", "123-4567", "2024-02-29", "example.org"):
        assert gone not in found[0].text
    assert [tuple(f) for f in found[2:]] == [("plain 12", 0), ("", 0), (None, 0)]


def test_private_values_beside_other_numbers_are_found(spark):
    # Made up for the test: a well-known sample card number, phone numbers and dates.
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    texts = {
        f"{card} 123": (1, [card]),
        f"{spaced} 12/27": (1, [spaced]),
        f"1234 {spaced} 123": (1, [spaced]),
        f"{card} {spaced}": (2, [card, spaced]),
        "555-123-4567 555-987-6543": (2, ["123-4567", "987-6543"]),
        f"{card} 12/25/1980": (2, [card, "12/25/1980"]),
        f"{card} 555-123-4567": (2, [card, "123-4567"]),
        "4111111111111112 123": (0, []),
        "1 " * 20_000: (None, []),
    }
    rows = table(spark, list(texts)).select("text", pseudonyms.pseudonymised("text", "k").alias("f")).collect()
    for text, found in rows:
        count, gone = texts[text]
        assert count in (None, found.replaced), text
        assert not any(value in found.text for value in gone), text
        assert re.sub(r"\d", "9", found.text) == re.sub(r"\d", "9", text)


def test_permutation_meets_every_value_once(spark):
    moved = spark.range(91).select(pseudonyms.permuted(F.col("id"), F.lit(7), F.lit(13), F.lit("k")).alias("x"))
    assert sorted(r.x for r in moved.collect()) == list(range(91))


def test_a_group_of_edited_copies_takes_few_comparisons_and_loses_no_link(spark, monkeypatch):
    draw = random.Random(8)
    # Made up for the test: a text of invented words, and copies of it with one to three words changed.
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    text, lines = [word() for _ in range(60)], []
    for n in range(240):
        copy = list(text)
        for place in draw.sample(range(60), 1 + n % 3):
            copy[place] = draw.choice(["other", "words", word()])
        lines.append(" ".join(copy))
    documents = table(spark, lines).select(F.struct("doc_id").alias("key"), "text")
    rows = fuzzy_lines.lines_of(documents).select("id", fuzzy_lines.shingles("line").alias("set")).collect()
    sets, compared, alike = {r.id: set(r.set) for r in rows}, [], fuzzy_lines.alike
    monkeypatch.setattr(fuzzy_lines, "alike", lambda pairs, sets: compared.append(pairs.count()) or alike(pairs, sets))
    removed = fuzzy_lines.repeated_lines(documents).count()
    near = [(a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= fuzzy_lines.LEAST * len(sets[a] | sets[b])]
    found = len(set(groups(near, sets).values()))
    assert 1 < found < len(sets) and removed == len(lines) - found
    assert sum(compared) < len(sets) * (len(sets) - 1) / 2 / 5
