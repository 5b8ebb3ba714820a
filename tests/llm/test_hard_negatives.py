"""Hard negatives against brute force, on small made-up vectors with odd rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.llm import hard_negatives

SCHEMA = "id long, vec array<float>, label string"


def vectors():
    draw = random.Random(4)
    middles = [[draw.gauss(0, 1) for _ in range(20)] for _ in range(4)]
    rows = [(n, [m + draw.gauss(0, 0.4) for m in middles[n % 4]], "ab"[draw.random() < 0.3]) for n in range(400)]
    rows += [(400 + n, rows[8][1], "a") for n in range(40)]  # ties
    rows += [(500, None, "a"), (501, [1.0, None], "a"), (502, [math.nan] * 20, "b"), (503, [math.inf], "b"), (504, [0.0] * 20, "a")]
    rows += [(505, [], "b"), (506, [3.0], "b"), (None, [1.0] * 20, "a"), (507, [1.0] * 20, None), (8, [9.0] * 20, "z")]
    return rows


def brute_force(rows, scale, positives, negatives, percent):
    fit = {}
    for key, vector, label in rows:
        if key is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            fit[key] = min(fit.get(key, ("~",)), (label, [int(math.floor(float(np.float32(x)) * scale)) for x in vector]))
    for key in (k for k in fit if k % 10 == 0):
        label, vector = fit[key]
        score = {k: sum(a * b for a, b in zip(vector, v)) for k, (_, v) in fit.items()}
        first = sorted((-score[k], k) for k in fit if fit[k][0] == label and k != key)[:positives]
        for minus, positive in first:
            near = sorted((-score[k], k) for k in fit if fit[k][0] != label and -minus * percent <= 100 * score[k] <= -minus * 100)
            yield from ((key, positive, n, k, -minus, -s) for n, (s, k) in enumerate(near[:negatives], 1))


@pytest.mark.parametrize("scale", [256, 1 << 27])
def test_equals_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "ROW_NUMBERS", 2000)
    monkeypatch.setattr(hard_negatives, "ANCHOR_NUMBERS", 400)
    table = spark.createDataFrame(vectors(), SCHEMA).withColumns({"key": F.lit("k"), "hash": F.lit(1), "group": F.lit(None)})
    found = hard_negatives.hard_negatives(table, "id", "vec", "label", F.col("id") % 10 == 0, scale, 4, 3, 70).collect()
    expected = sorted(brute_force(vectors(), scale, 4, 3, 70))
    assert len(expected) > 100 and sorted(tuple(row) for row in found) == expected


def test_intervals_hold_the_product():
    draw = np.random.default_rng(1)
    rows, one = draw.normal(size=(500, 70)) * draw.lognormal(size=(500, 1)), draw.normal(size=70)
    low, high = hard_negatives.intervals(hard_negatives.coded(rows), one)
    exact = rows @ one
    assert (low <= exact).all() and (exact <= high).all()
    assert (high - low).mean() < 1.5 * np.linalg.norm(one) * np.linalg.norm(rows, axis=1).mean()


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), "id", "vec", "label", F.lit(True)).collect() == []
