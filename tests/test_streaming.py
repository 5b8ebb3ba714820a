"""Streaming jobs: stopped half-way, restarted from their checkpoints, compared with batch answers."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from lotwise import streaming
from lotwise.plans import reports
from lotwise.plans.dimension import build_dim_zones
from lotwise.plans.facts import build_fact_occupancy
from lotwise.plans.reference_sql import reference_sql
from lotwise.sources.tables import read_inputs

SLICES = 4


def land(spark, readings, folder, first, last):
    lo, hi = readings.agg(F.min("src_row"), F.max("src_row")).first()
    width = (hi - lo) // SLICES + 1
    for k in range(first, last):
        part = readings.where((F.col("src_row") >= lo + k * width) & (F.col("src_row") < lo + (k + 1) * width))
        part.coalesce(1).write.mode("append").parquet(folder)


def run_with_restart(spark, readings, root, start):
    landing = f"{root}/landing"
    for first, last in ((0, SLICES // 2), (SLICES // 2, SLICES)):
        land(spark, readings, landing, first, last)
        queries = start(streaming.reading_stream(spark, landing), f"{root}/out", f"{root}/checkpoint")
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
    return f"{root}/out"


@pytest.fixture(scope="module")
def world(spark):
    source = data_dir("sf0.001")
    inputs = read_inputs(spark, source)
    return source, inputs, build_dim_zones(inputs.zones)


def test_fact_ingest_numbers_across_batches_and_restarts(spark, scratch, world):
    source, inputs, dim = world
    out = run_with_restart(spark, inputs.readings, scratch, lambda s, o, c: streaming.start_fact_ingest(s, inputs.sections, dim, o, c))
    facts = streaming.read_ingested_facts(spark, out)
    assert_same(facts, reference_sql("build_fact_occupancy"), source)
    # A replayed run over the same checkpoint adds nothing.
    q = streaming.start_fact_ingest(streaming.reading_stream(spark, f"{scratch}/landing"), inputs.sections, dim, out, f"{scratch}/checkpoint")
    q.awaitTermination()
    assert streaming.read_ingested_facts(spark, out).count() == facts.count()


def test_event_front_jobs_and_dedup_match_batch(spark, scratch, world):
    source, inputs, dim = world
    out = run_with_restart(spark, inputs.readings, f"{scratch}/late", lambda s, o, c: streaming.start_late_readings(s, o, c))
    late = streaming.late_readings_so_far(spark, out)
    assert late.count() > 0
    assert late.where(F.col("lateness_minutes") <= 120).count() == 0
    out = run_with_restart(spark, inputs.readings, f"{scratch}/win", lambda s, o, c: streaming.start_hourly_windows(s, inputs.sections, dim, o, c))
    windows = streaming.hourly_windows_so_far(spark, out, dim)
    series = reports.zone_hourly_series(build_fact_occupancy(inputs.readings, inputs.sections, dim), dim)
    # Readings more than eleven days late are rare; windows otherwise equal the batch hourly series.
    assert windows.agg(F.sum("total_events")).first()[0] <= series.agg(F.sum("total_events")).first()[0]
    assert windows.count() > 0.9 * series.count()
    out = run_with_restart(spark, inputs.readings, f"{scratch}/dedup", lambda s, o, c: streaming.start_dedup(s, o, c))
    kept = streaming.deduplicated_so_far(spark, out)
    value_cols = [c for c in inputs.readings.columns if c != "src_row"]
    first = inputs.readings.groupBy(*value_cols).agg(F.min("src_row").alias("src_row"))
    assert kept.count() == first.count()
    assert kept.select("src_row").exceptAll(first.select("src_row")).count() == 0


def test_front_is_independent_of_the_session_time_zone(spark):
    import datetime as dt

    rows = [(1, dt.datetime(2026, 3, 8, 2, 30)), (2, dt.datetime(2026, 3, 8, 1, 0))]
    batch = spark.createDataFrame(rows, "src_row long, event_timestamp timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        fronts = {r.src_row: r.front for r in streaming.occupancy.with_front(batch, dt.datetime(2026, 3, 8, 2, 15)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert fronts == {1: dt.datetime(2026, 3, 8, 2, 15), 2: dt.datetime(2026, 3, 8, 2, 30)}


def test_hourly_windows_drop_readings_more_than_eleven_days_behind(spark, scratch):
    import datetime as dt

    from lotwise import schemas

    # Made-up readings of one zone: the front reaches 20 March, then one reading arrives
    # ten days behind it (counted) and one twelve days behind (dropped).
    zones = spark.createDataFrame([(0, None, "North Lot", 1, "AREA 1", 10, None)], schemas.RAW_ZONES)
    sections = spark.createDataFrame([("Zone A", "NORTH LOT")], schemas.SECTION_MAP)
    dim = build_dim_zones(zones)

    def reading(pos, ts):
        return (pos, ts, 1, "Zone A", "Occupied", "Car", 1.0, 10, 20.0, "Low", None, None)

    batches = [
        [reading(1, "2026-03-01 08:10:00"), reading(2, "2026-03-20 09:00:00")],
        [reading(3, "2026-03-10 09:30:00"), reading(4, "2026-03-08 08:59:59")],
    ]
    landing = f"{scratch}/landing"
    for rows in batches:
        spark.createDataFrame(rows, schemas.RAW_READINGS).coalesce(1).write.mode("append").parquet(landing)
    q = streaming.start_hourly_windows(streaming.reading_stream(spark, landing), sections, dim, f"{scratch}/out", f"{scratch}/ck")
    q.awaitTermination()
    got = {r.window_start: r.total_events for r in streaming.hourly_windows_so_far(spark, f"{scratch}/out", dim).collect()}
    assert got == {
        dt.datetime(2026, 3, 1, 8): 1,
        dt.datetime(2026, 3, 20, 9): 1,
        dt.datetime(2026, 3, 10, 9): 1,
    }


def test_copies_are_known_across_restarts_without_a_state_store(spark, scratch):
    import pathlib

    from lotwise import schemas

    def reading(pos, ts="2026-03-01 08:10:00", status="Occupied", paid=1.0):
        return (pos, ts, 1, "Zone A", status, "Car", paid, 10, 20.0, "Low", None, None)

    # Made-up readings: copies within a batch and across batches, a missing and an invalid number, and other spellings.
    nan = float("nan")
    batches = [
        [reading(2), reading(1), reading(3, paid=None), reading(4, paid=nan), reading(5, paid=-0.0), reading(6, ts="2026-03-05 08:00:00")],
        [reading(7), reading(8, paid=None), reading(9, paid=nan), reading(10, status="occupied"), reading(11, paid=2.0)],
        [reading(12, ts="2026-03-05 08:00:00"), reading(13, status="occupied "), reading(14, ts="2026-03-02 08:10:00")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schemas.RAW_READINGS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        streaming.start_dedup(streaming.reading_stream(spark, f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    kept = {r.src_row: r for r in streaming.deduplicated_so_far(spark, f"{scratch}/out").collect()}
    assert sorted(kept) == [1, 3, 4, 5, 6, 10, 11, 13, 14]
    assert str(kept[5].Payment_Amount) == "-0.0" and kept[3].Payment_Amount is None
    assert not pathlib.Path(scratch, "ck", "state").exists()


def test_pairs_are_known_across_restarts_without_a_state_store(spark, scratch):
    import pathlib

    from lotwise import schemas

    def reading(pos, ts, spot=1):
        return (pos, ts, spot, "Zone A", "Occupied", "Car", 1.0, 10, 20.0, "Low", None, None)

    # Made-up readings: pairs that repeat within a batch and across batches, with and without a spot.
    first, second, later = "2026-03-01 08:10:00", "2026-03-02 08:10:00", "2026-03-09 08:10:00"
    batches = [
        [reading(1, first), reading(2, first), reading(3, later), reading(4, second, None)],
        [reading(5, first), reading(6, second), reading(7, second, None)],
        [reading(8, later), reading(9, later, 2), reading(10, first)],
    ]
    sections = spark.createDataFrame([("Zone A", "NORTH LOT")], schemas.SECTION_MAP)
    dim = build_dim_zones(spark.createDataFrame([(0, None, "North Lot", 1, "AREA 1", 10, None)], schemas.RAW_ZONES))
    for rows in batches:
        spark.createDataFrame(rows, schemas.RAW_READINGS).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        landed = streaming.reading_stream(spark, f"{scratch}/landing")
        for query in streaming.start_quality_monitor(landed, sections, dim, f"{scratch}/out", f"{scratch}/ck"):
            query.awaitTermination()
    assert streaming.quality_now(spark, f"{scratch}/out").first() == (0, 5, 0, False)
    assert [p.parent.name for p in pathlib.Path(scratch, "ck").glob("*/state")] == ["totals"]
