"""The whole corpus pipeline on a small made-up corpus with odd rows."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_does_its_work_on_odd_documents(spark, tmp_path):
    draw = random.Random(3)
    # Made up for the test: two languages of invented words.
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(300)] for lang, letters in (("xa", "aeimnst"), ("xb", "uoklprz"))}
    prose = lambda lang, n=40: " ".join(draw.choices(words[lang], k=n))
    benchmark = prose("xa", 15)
    rows = [(n, prose(lang), lang) for n, lang in enumerate(["xa", "xb"] * 40)]
    rows += [(100, rows[0][1] + " end", None), (101, rows[1][1], None), (102, f"{prose('xa')}\n{benchmark}\n{prose('xa')}", None)]
    rows += [(103, None, None), (104, "", "xa"), (105, "12 34", None), (None, prose("xb"), None), (5, prose("xa"), None), (106, f"{prose('xa')}\n{rows[2][1]}", None)]
    table = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", benchmark), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, ids = corpus_pipeline.queries.table(spark, str(tmp_path), "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "test")
        assert docs.columns == before.columns or name == corpus_pipeline.STAGES[-1][0]
        ids.append(sorted(r.doc_id for r in docs.collect() if r.doc_id is not None))
    language, lines, copies, clean, encoded = ids
    assert not {103, 104, 105} & set(language) and {*range(80), 100, 101, 102, 106} <= set(language)
    assert lines == language
    assert 102 in copies and 102 not in clean and encoded == clean
    assert {*range(2, 80)} <= set(clean) and docs.where("doc_id IS NULL").count() == 1 and clean.count(5) == 2
