"""Operators against brute-force answers, under several partitionings and skews."""

import random

import pytest
from pyspark.sql import functions as F

from lotwise.operators import keep_first, lookup_join, number_rows, plan_buckets, running_max_before


def keys_frame(spark, keys, partitions):
    rows = [(k, (k * 7919) % 1000 - 500) for k in keys]
    return spark.createDataFrame(rows, "pos long, v long").repartition(partitions)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_number_rows_is_gap_free_in_key_order(spark, partitions):
    rnd = random.Random(7)
    keys = rnd.sample(range(10_000_000), 5_000)
    df = keys_frame(spark, keys, partitions)
    got = {r["pos"]: r["id"] for r in number_rows(df, "pos", min_rows_per_bucket=100).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert got == expected


def test_number_rows_splits_crowded_ranges(spark):
    # Most keys crowd into a narrow range next to a few far-away ones.
    keys = list(range(1_000, 6_000)) + [10**12, 2 * 10**12, 3 * 10**12]
    df = keys_frame(spark, keys, 4)
    plan = plan_buckets(df, "pos", rows_per_bucket=500, min_rows_per_bucket=100)
    assert plan.edges, "the crowded range should be cut at its quantiles"
    assert max(c for _, c, _ in plan.stats) <= 1_000
    got = [r["id"] for r in number_rows(df, "pos", rows_per_bucket=500, min_rows_per_bucket=100).orderBy("pos").collect()]
    assert got == list(range(1, len(keys) + 1))


def test_number_rows_on_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], "pos long")
    assert number_rows(empty, "pos").count() == 0
    single = spark.createDataFrame([(42,)], "pos long")
    assert [r["id"] for r in number_rows(single, "pos").collect()] == [1]


@pytest.mark.parametrize("partitions", [1, 5])
def test_running_max_before_matches_brute_force(spark, partitions):
    rnd = random.Random(11)
    keys = rnd.sample(range(1_000_000), 3_000)
    values = {k: (rnd.randint(0, 10_000) if rnd.random() > 0.05 else None) for k in keys}
    df = spark.createDataFrame([(k, v) for k, v in values.items()], "pos long, v long").repartition(partitions)
    got = {r["pos"]: r["front"] for r in running_max_before(df, "pos", "v", "front", min_rows_per_bucket=100).collect()}
    front = None
    for k in sorted(keys):
        assert got[k] == front, k
        v = values[k]
        if v is not None and (front is None or v > front):
            front = v


def test_keep_first_per_key_with_hot_and_null_keys(spark):
    rows = [("hot", i, f"x{i}") for i in range(2_000, 0, -1)] + [(None, 5, "n5"), (None, 3, "n3"), ("cold", 9, "c9")]
    df = spark.createDataFrame(rows, "k string, pos long, payload string").repartition(7)
    got = sorted((r["k"] or "", r["pos"], r["payload"]) for r in keep_first(df, ["k"], "pos").collect())
    assert got == [("", 3, "n3"), ("cold", 9, "c9"), ("hot", 1, "x1")]


@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_with_a_hot_key_and_no_broadcast(spark, null_safe):
    big = spark.createDataFrame([(i, "A" if i % 3 else (None if i % 2 else "B")) for i in range(3_000)], "id long, k string")
    small = spark.createDataFrame([("A", 1), ("B", 2), (None, 3)], "k string, z int")

    def rows():
        return sorted((r["id"], r["k"] or "", r["z"]) for r in lookup_join(big, small, ["k"], "left", null_safe=null_safe).collect())

    expected = rows()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows() == expected and len(expected) == 3_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert {z for _, k, z in expected if k == ""} == ({3} if null_safe else {None})


def test_rows_without_an_order_are_an_error(spark):
    rows = spark.createDataFrame([(1,), (None,)], "pos long")
    with pytest.raises(ValueError, match="1 rows have no pos"):
        number_rows(rows, "pos")


def test_lookup_join_anti_and_semi(spark):
    big = spark.createDataFrame([(i, f"k{i % 4}") for i in range(400)], "id long, k string")
    small = spark.createDataFrame([("k0",), ("k2",)], "k string")
    semi = lookup_join(big, small, ["k"], "left_semi")
    anti = lookup_join(big, small, ["k"], "left_anti")
    assert semi.columns == ["id", "k"] and anti.columns == ["id", "k"]
    assert sorted(r.id for r in semi.collect()) == [i for i in range(400) if i % 4 in (0, 2)]
    assert sorted(r.id for r in anti.collect()) == [i for i in range(400) if i % 4 in (1, 3)]


@pytest.mark.parametrize("keys", ["outliers", "clusters", "files"])
def test_no_bucket_exceeds_twice_its_share(spark, keys):
    positions = {
        "outliers": [-(1 << 60), *range(5000), 1 << 61, (1 << 62) - 1],
        "clusters": [n**5 for n in range(2500)] + [10**18 + n for n in range(2500)],
        "files": [file * (1 << 33) + n for file, rows in ((0, 10), (1, 4000), (900, 990)) for n in range(rows)],
    }[keys]
    df = spark.createDataFrame([(p,) for p in positions], "pos long").repartition(5)
    options = {"rows_per_bucket": 100, "min_rows_per_bucket": 10}
    plan = plan_buckets(df, "pos", **options)
    assert max(rows for _, rows, _ in plan.stats) <= 200 and sum(rows for _, rows, _ in plan.stats) == len(positions)
    numbered = number_rows(df, "pos", **options).collect()
    assert {r.id: r.pos for r in numbered} == dict(enumerate(sorted(positions), 1))
    ordered = sorted(positions)
    assert {r.pos: r.before for r in running_max_before(df, "pos", "pos", "before", **options).collect()} == dict(zip(ordered, [None, *ordered]))
