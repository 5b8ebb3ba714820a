"""Forecast, repair and spelling help, against brute force on small made-up tables with odd rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from lotwise import jobs, schemas
from lotwise.plans.forecast import occupancy_forecast
from lotwise.plans.suggestions import closest, lookup_suggestions

DIM = "zone_id int, zone_name string"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_closest_names_equal_brute_force(spark, distance):
    draw = random.Random(distance)
    names = ["".join(draw.choices("AB É", k=draw.randint(0, 7))) for _ in range(60)] + ["𝒳Y", "AAAAAAAAAAAA", None]
    wanted = ["".join(draw.choices("AB É", k=draw.randint(0, 8))) for _ in range(60)] + ["𝒳", "ZZZZZZZZZ", None]
    found = closest(spark.createDataFrame([(w,) for w in wanted], "target string"), spark.createDataFrame([(n,) for n in names], "zone_name string"), distance)
    expected = set()
    for target in set(wanted) - {None}:
        least = min(edits(target, n) for n in names if n is not None)
        expected |= {(target, n, least) for n in names if n is not None and edits(target, n) == least <= distance}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_every_missing_entry_is_listed(spark):
    sections = spark.createDataFrame([("a", "North"), ("b", "nrth"), ("c", "far away"), ("d", "Sout"), ("e", "North ")], "section string, zone_name string")
    dim = spark.createDataFrame([(1, "NORTH"), (2, "SOUTH"), (3, "SHOUT"), (4, None)], DIM)
    found = {tuple(r) for r in lookup_suggestions(sections, dim).collect()}
    assert found == {("b", "NRTH", "NORTH", 1), ("c", "FAR AWAY", None, None), ("d", "SOUT", "SOUTH", 1), ("d", "SOUT", "SHOUT", 1), ("e", "NORTH ", "NORTH", 1)}


def squared_error(rows, share):
    """Sum over readings of (occupied - prediction) squared, and their number."""
    return sum(r.occupied_events * (1 - share(r)) ** 2 + (r.total_events - r.occupied_events) * share(r) ** 2 for r in rows)


def test_forecast_beats_the_constant_share_and_learns_from_history_only(spark):
    _, dim, facts = jobs.built(spark, data_dir("sf0.01"))
    zoned = facts.join(dim, "zone_id", "left_semi")
    start = zoned.agg(F.max("event_timestamp")).first()[0].replace(hour=0, minute=0, second=0) - dt.timedelta(days=6)
    usual = zoned.where(F.col("event_timestamp") < F.lit(start).cast("timestamp_ntz")).agg(F.avg("is_occupied")).first()[0]
    rows = occupancy_forecast(facts, dim).collect()
    assert sum(r.total_events for r in rows) == zoned.where(F.col("event_timestamp") >= F.lit(start).cast("timestamp_ntz")).count()
    assert all(0 <= r.predicted_rate <= 1 for r in rows) and min(r.hour_start for r in rows) >= start
    assert squared_error(rows, lambda r: r.predicted_rate) < squared_error(rows, lambda r: usual)
    turned = facts.withColumn("is_occupied", F.when(F.col("event_timestamp") >= F.lit(start).cast("timestamp_ntz"), 1 - F.col("is_occupied")).otherwise(F.col("is_occupied")).cast("smallint"))
    again = {(r.zone_name, r.hour_start): r.predicted_rate for r in occupancy_forecast(turned, dim).collect()}
    assert all(abs(again[r.zone_name, r.hour_start] - r.predicted_rate) < 1e-12 for r in rows)


def fact(n, at, zone, occupied):
    return (n, at, zone, 1, "Occupied" if occupied else "Vacant", int(occupied), int(at.hour in (7, 8, 9, 17, 18, 19)), None, None, None, None, None)


def test_forecast_finds_real_effects_and_has_an_answer_without_history(spark):
    draw = random.Random(2)
    rates = {1: 0.9, 2: 0.5, 3: 0.1}
    first = dt.datetime(2026, 3, 1)
    rows = [fact(n, first + dt.timedelta(hours=n % 1000), 1 + n % 3, draw.random() < rates[1 + n % 3]) for n in range(30000)]
    last = first + dt.timedelta(hours=999)
    rows += [fact(-1, last, 4, True), fact(-2, last, None, True), fact(-3, last + dt.timedelta(days=30), 99, True)]
    dim = spark.createDataFrame([(n, f"Z{n}") for n in range(1, 5)], DIM)
    found = occupancy_forecast(spark.createDataFrame(rows, schemas.FACT_OCCUPANCY), dim, days=3).collect()
    means = {zone: [r.predicted_rate for r in found if r.zone_name == f"Z{zone}"] for zone in range(1, 5)}
    assert all(abs(sum(means[z]) / len(means[z]) - rate) < 0.05 for z, rate in rates.items())
    assert len(means[4]) == 1 and 0.3 < means[4][0] < 0.7
    only = occupancy_forecast(spark.createDataFrame(rows[:3], schemas.FACT_OCCUPANCY), dim).collect()
    assert [r.predicted_rate for r in only] == [0.5] * 3
    assert occupancy_forecast(spark.createDataFrame([], schemas.FACT_OCCUPANCY), dim).collect() == []


def stripped(text):
    return None if text is None else text.strip().upper()
