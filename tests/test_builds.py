"""Dimension and fact rules on small hand-made inputs (names and values are made up)."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from lotwise import schemas
from lotwise.plans.dimension import build_dim_zones, zone_name_conflicts, zone_rejects
from lotwise.plans.facts import build_fact_occupancy, lookup_missing, lookup_status
from lotwise.plans.quality import advisory_counts, check_duplicates, duplicate_reading_groups, unmapped_sections


def zones(spark, rows):
    full = [(i, None, name, 100 + i, f"AREA {100 + i}", cap, ts) for i, (name, cap, ts) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.RAW_ZONES)


def readings(spark, rows):
    full = [
        (i, ts, spot, section, status, "Car", 1.0, 30, 20.0, "Low", 50.0, None)
        for i, (ts, spot, section, status) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.RAW_READINGS)


def test_filters_run_before_dedup_and_numbering_follows_file_order(spark):
    z = zones(spark, [("b", 0, None), ("B", 7, None), ("a", 3, None), (" b", 9, None)])
    got = [(r.zone_id, r.zone_name, r.total_capacity) for r in build_dim_zones(z).orderBy("zone_id").collect()]
    assert got == [(1, "B", 7), (2, "A", 3)]


def test_only_exact_sentinel_is_dropped_and_null_names_stay(spark):
    z = zones(spark, [("Unknown", 5, None), (" unknown ", 5, None), (None, 5, None), ("Kept ", 5, "2026-02-27 7:46:40")])
    dim = build_dim_zones(z).orderBy("zone_id").collect()
    assert [r.zone_name for r in dim] == ["UNKNOWN", None, "KEPT"]
    assert dim[2].load_timestamp == dt.datetime(2026, 2, 27, 7, 46, 40)
    rejects = {r.src_row: r.reason for r in zone_rejects(z).collect()}
    assert rejects == {0: "sentinel"}


def test_rejects_and_conflicts_account_for_every_row(spark):
    z = zones(spark, [("x", 1, None), ("X ", 2, None), ("Unknown", 3, None), ("y", None, None), ("y", -4, None), ("x", 1, None), ("Y", 6, None)])
    kept = build_dim_zones(z).count()
    rejected = {r.src_row: r.reason for r in zone_rejects(z).collect()}
    assert kept + len(rejected) == 7
    assert rejected == {1: "duplicate", 2: "sentinel", 3: "capacity", 4: "capacity", 5: "duplicate"}
    conflicts = {r.zone_name: (r.listings, r.capacities, r.kept_src_row, r.kept_capacity) for r in zone_name_conflicts(z).collect()}
    assert conflicts == {"X": (3, 2, 0, 1)}


@pytest.fixture
def small_world(spark):
    z = zones(spark, [("North Lot", 10, None), ("South Lot", 20, None)])
    sections = spark.createDataFrame(
        [("Zone A", "north lot"), ("Zone B", "South Lot "), ("Zone C", "Nowhere")], schemas.SECTION_MAP
    )
    return z, sections


def test_lookup_is_exact_and_keeps_every_reading(spark, small_world):
    z, sections = small_world
    dim = build_dim_zones(z)
    r = readings(spark, [
        ("2026-03-01 08:00:00", 1, "Zone A", "Occupied"),
        ("2026-03-01 08:00:00", 1, "zone a", "Vacant"),
        ("2026-03-01 09:00:00", 2, None, "occupied"),
        ("2026-03-01 10:00:00", 3, "Zone B", None),
        ("2026-03-01 10:00:00", 3, "Zone C", "Vacant"),
    ])
    facts = build_fact_occupancy(r, sections, dim).orderBy("id").collect()
    assert [f.id for f in facts] == [1, 2, 3, 4, 5]
    assert [f.zone_id for f in facts] == [1, None, None, None, None]
    assert [f.is_occupied for f in facts] == [1, 0, 0, 0, 0]
    assert [f.peak_hour_flag for f in facts] == [1, 1, 1, 0, 0]
    verdict = advisory_counts(build_fact_occupancy(r, sections, dim)).first()
    assert (verdict.null_zones, verdict.dupes, verdict.invalid, verdict.passed) == (4, 2, 2, False)
    status = {x.section: (x.zone_id, x.status) for x in lookup_status(sections, dim).collect()}
    assert status == {"Zone A": (1, "OK"), "Zone B": (None, "NOT FOUND"), "Zone C": (None, "NOT FOUND")}
    assert sorted(x.section for x in lookup_missing(sections, dim).collect()) == ["Zone B", "Zone C"]
    reasons = {x.section: (x.readings, x.reason) for x in unmapped_sections(r, sections, dim).collect()}
    assert reasons == {"zone a": (1, "unknown section"), None: (1, "no section"), "Zone B": (1, "target missing"), "Zone C": (1, "target missing")}


def test_duplicates_count_surplus_rows(spark, small_world):
    z, sections = small_world
    r = readings(spark, [
        ("2026-03-01 08:00:00", 1, "Zone A", "Occupied"),
        ("2026-03-01 08:00:00", 1, "Zone A", "Vacant"),
        ("2026-03-01 08:00:00", 1, "Zone A", None),
        ("2026-03-01 08:00:00", 2, "Zone A", "Vacant"),
    ])
    facts = build_fact_occupancy(r, sections, build_dim_zones(z))
    assert check_duplicates(facts).first()[0] == 2
    groups = [(g.spot_id, g.readings, g.statuses, g.first_id) for g in duplicate_reading_groups(facts).collect()]
    assert groups == [(1, 3, 3, 1)]


def test_unreadable_event_time_fails_the_build(spark, small_world):
    z, sections = small_world
    r = readings(spark, [("2026-03-01 08:00:00", 1, "Zone A", "Occupied"), ("46:40.0", 1, "Zone A", "Occupied")])
    with pytest.raises(PySparkException, match="unreadable event timestamp"):
        build_fact_occupancy(r, sections, build_dim_zones(z)).collect()
