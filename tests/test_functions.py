"""Column functions on small hand-made rows, edge cases included."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lotwise import functions as L


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_normalize_name_strips_unicode_space_and_upper_cases(spark):
    df = one_column(spark, ["\tmadinat  qiwe ", " unknown ", "St. Wekha Rowera", "straße", None, "　x "], "string")
    got = [r[0] for r in df.select(L.normalize_name("v")).collect()]
    assert got == ["MADINAT  QIWE", "UNKNOWN", "ST. WEKHA ROWERA", "STRASSE", None, "X"]


@pytest.mark.parametrize(
    "part,whole,half_up,half_even",
    [(1, 16, 6.3, 6.2), (23, 80, 28.8, 28.7), (0, 5, 0.0, 0.0), (5, 5, 100.0, 100.0), (1, 3, 33.3, 33.3), (2, 3, 66.7, 66.7)],
)
def test_two_rounding_rules(spark, part, whole, half_up, half_even):
    df = spark.createDataFrame([(part, whole)], "k long, n long")
    row = df.select(L.pct_half_up("k", "n").alias("up"), L.rate_pct_half_even("k", "n").alias("even")).first()
    assert row["up"] == half_up
    assert row["even"] == half_even


def test_half_up_matches_exact_arithmetic_for_all_small_ratios(spark):
    pairs = spark.range(1, 401).select(F.col("id").alias("n"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("id"))).alias("k"))
    got = {(r["k"], r["n"]): r["p"] for r in pairs.select("k", "n", L.pct_half_up("k", "n").alias("p")).collect()}
    for (k, n), p in got.items():
        expected = (2000 * k + n) // (2 * n) / 10
        assert p == expected, (k, n)


def test_empty_rate_is_zero_and_empty_half_up_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "k long, n long")
    row = df.select(L.pct_half_up("k", "n").alias("up"), L.rate_pct_half_even("k", "n").alias("even")).first()
    assert row["up"] is None
    assert row["even"] == 0.0


def test_peak_flag_uses_whole_hours(spark):
    times = ["2026-03-02 06:59:59", "2026-03-02 07:00:00", "2026-03-02 09:59:59", "2026-03-02 10:00:00",
             "2026-03-02 16:59:59", "2026-03-02 17:00:00", "2026-03-02 19:59:59", "2026-03-02 20:00:00"]
    df = one_column(spark, times, "string").select(F.col("v").cast("timestamp_ntz").alias("ts"))
    assert [r[0] for r in df.select(L.peak_flag("ts")).collect()] == [0, 1, 1, 0, 0, 1, 1, 0]
    assert df.select(L.peak_flag(F.lit(None).cast("timestamp_ntz"))).first()[0] == 0


def test_occupied_flag_and_status_validity(spark):
    df = one_column(spark, ["Occupied", "Vacant", "occupied", None, " Occupied", "VACANT"], "string")
    rows = df.select(L.occupied_flag("v").alias("f"), L.is_valid_status("v").alias("ok")).collect()
    assert [r["f"] for r in rows] == [1, 0, 0, 0, 0, 0]
    assert [r["ok"] for r in rows] == [True, True, False, False, False, False]


def test_try_parse_timestamp_accepts_one_digit_hours_and_rejects_bare_times(spark):
    df = one_column(spark, ["2026-02-27 07:46:40", "2026-02-27 7:46:40", "46:40.0", None, "12:46:40", "2026-13-01 00:00:00"], "string")
    got = [r[0] for r in df.select(L.try_parse_timestamp("v")).collect()]
    assert got == [dt.datetime(2026, 2, 27, 7, 46, 40), dt.datetime(2026, 2, 27, 7, 46, 40), None, None, None, None]


def test_event_times_have_one_format(spark):
    df = one_column(spark, ["2026-02-27 07:46:40", None], "string")
    assert [r.at for r in L.with_event_time(df, "v", "at").collect()] == [dt.datetime(2026, 2, 27, 7, 46, 40), None]
    for text in ("46:40.0", "2026-3-1T7:00:00.5", "2026-03-01 7:00:00", "2026-03-01T07:00:00", "2026-13-01 00:00:00", "2026-03-01 07:00:00 "):
        with pytest.raises(PySparkException, match="unreadable"):
            L.with_event_time(one_column(spark, [text], "string"), "v", "at").collect()


def test_day_name_hour_start_and_hour_ignore_session_zone(spark):
    df = one_column(spark, ["2026-03-08 02:30:00", "2026-05-31 23:59:59"], "string").select(F.col("v").cast("timestamp_ntz").alias("ts"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = df.select(L.day_name("ts").alias("d"), L.hour_of_day("ts").alias("h"), L.hour_start("ts").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [(r["d"], r["h"], r["s"]) for r in rows] == [
        ("Sunday", 2, dt.datetime(2026, 3, 8, 2, 0)),
        ("Sunday", 23, dt.datetime(2026, 5, 31, 23, 0)),
    ]


def test_text_too_long_never_null(spark):
    df = one_column(spark, ["x" * 21, "x" * 20, None], "string")
    assert [r[0] for r in df.select(L.text_too_long("v", 20)).collect()] == [True, False, False]
