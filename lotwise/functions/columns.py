"""Column expressions shared by the builds and reports.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import rules

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c: ColumnOrName) -> Column:
    """Strip Unicode white space (tabs, no-break spaces, ...) from both ends, then upper-case.

    Spark's ``trim`` only removes ASCII spaces, so a regular expression over
    the White_Space class is used instead. Inner spaces and punctuation stay.
    """
    ws = rules.WHITE_SPACE_CLASS
    stripped = F.regexp_replace(_col(c), f"^{ws}+|{ws}+$", "")
    return F.upper(stripped)


# Text that looks like a calendar date and a clock time; hours, months and days may have one digit.
_DATE_TIME_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{2}:\d{2}(\.\d{1,9})?$"

# Text layout of sensor event times.
_EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def try_parse_timestamp(c: ColumnOrName) -> Column:
    """Text to TIMESTAMP_NTZ, or NULL when the text is no valid date and time.

    The cast keeps the wall clock as written (no session time zone is
    applied) and accepts one-digit hours; the shape test rejects text the
    cast would still accept without a full date and time, such as a bare
    date or year, and broken text such as ``46:40.0`` stays NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_DATE_TIME_SHAPE), c.try_cast("timestamp_ntz"))


def with_event_time(df: DataFrame, source: str, out: str) -> DataFrame:
    """Add ``out`` = the event time in ``source`` (``yyyy-MM-dd HH:mm:ss``); any other text fails the job.

    The text is parsed once, in a projection of its own, and the check and
    every later use read the parsed column; written inline, the parse would
    run once per use.
    """
    parsed = f"__parsed_{out}"
    df = df.withColumn(parsed, F.when(F.col(source).rlike(_EVENT_TIME_SHAPE), F.col(source).try_cast("timestamp_ntz")))
    bad = F.col(source).isNotNull() & F.col(parsed).isNull()
    checked = F.when(bad, F.raise_error(F.concat(F.lit("unreadable event timestamp: "), F.col(source)))).otherwise(F.col(parsed))
    return df.withColumn(out, checked.cast("timestamp_ntz")).drop(parsed)


def hour_of_day(ts: ColumnOrName) -> Column:
    """Wall-clock hour 0-23 of a zone-less timestamp."""
    return F.hour(_col(ts)).cast("int")


def hour_start(ts: ColumnOrName) -> Column:
    """The timestamp truncated to its whole hour, built from its fields so no zone is applied."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_name(ts: ColumnOrName) -> Column:
    """Full English weekday name ('Monday' ... 'Sunday') of the timestamp's date."""
    names = F.array(*[F.lit(n) for n in rules.WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(F.to_date(_col(ts))))


def occupied_flag(status: ColumnOrName) -> Column:
    """1 when the status is exactly 'Occupied', else 0 (NULL and variants included)."""
    return _col(status).eqNullSafe(rules.OCCUPIED).cast("smallint")


def peak_flag(ts: ColumnOrName, peak_hours: Sequence[int] = rules.PEAK_HOURS) -> Column:
    """1 when the wall-clock hour is a peak hour, else 0 (also for a NULL time)."""
    return F.when(F.hour(_col(ts)).isin(list(peak_hours)), 1).otherwise(0).cast("smallint")


def period_label(flag: ColumnOrName) -> Column:
    """'Peak hours' for flag 1, 'Off-peak' otherwise."""
    return F.when(_col(flag) == 1, rules.PEAK_LABEL).otherwise(rules.OFF_PEAK_LABEL)


def is_valid_status(status: ColumnOrName) -> Column:
    """True only for the exact valid statuses; NULL is invalid (never NULL itself)."""
    status = _col(status)
    return F.coalesce(status.isin(list(rules.VALID_STATUSES)), F.lit(False))


def pct_half_up(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Exact percentage part/whole to one decimal, ties rounded up, as a double.

    Integer arithmetic: floor((2000 * part + whole) / (2 * whole)) / 10, so
    1/16 gives 6.3 and 23/80 gives 28.8 with no floating-point error.
    NULL when ``whole`` is 0 or NULL.
    """
    k = _col(part).cast("long")
    n = _col(whole).cast("long")
    tenths = F.call_function("div", k * 2000 + n, F.nullif(n * 2, F.lit(0)))
    return (tenths.cast("double") / 10).cast("double")


def round_half_even(x: ColumnOrName, digits: int = 1) -> Column:
    """Round a double half to even at ``digits`` decimals (6.25 -> 6.2)."""
    scale = float(10**digits)
    return F.rint(_col(x) * scale) / scale


def rate_pct_half_even(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """part / whole * 100 in floating point, rounded half to even to one decimal; 0.0 when empty."""
    ratio = F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * 100
    return F.coalesce(round_half_even(ratio), F.lit(0.0))


def text_too_long(c: ColumnOrName, limit: int) -> Column:
    """True when a text value has more than ``limit`` characters."""
    return F.coalesce(F.length(_col(c)) > limit, F.lit(False))
