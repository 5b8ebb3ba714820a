"""Approximate reports against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from compare import data_dir
from lotwise import jobs
from lotwise.plans import reports


def test_distinct_spots_within_five_percent(spark):
    _, dim, facts = jobs.built(spark, data_dir("sf0.01"))
    approx = {r.zone_name: r.distinct_spots for r in reports.approx_distinct_spots(facts, dim).collect()}
    joined = jobs.star_join(spark, data_dir("sf0.01"))
    exact = {r.zone_name: r.n for r in joined.groupBy("zone_name").agg(F.count_distinct("spot_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for zone, n in exact.items():
        assert abs(approx[zone] - n) <= 0.05 * n, zone


def test_duration_quantiles_rank_within_one_percent(spark):
    _, dim, facts = jobs.built(spark, data_dir("sf0.01"))
    got = {r.zone_name: r for r in reports.approx_duration_quantiles(facts, dim).collect()}
    joined = jobs.star_join(spark, data_dir("sf0.01")).where(F.col("parking_duration_mins").isNotNull())
    values = {}
    for r in joined.select("zone_name", "parking_duration_mins").collect():
        values.setdefault(r.zone_name, []).append(r.parking_duration_mins)
    assert set(got) == set(values)
    for zone, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[zone].durations == n
        for q, value in ((0.5, got[zone].median_duration), (0.9, got[zone].p90_duration)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n), (zone, q)
