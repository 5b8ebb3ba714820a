"""Data-quality checks of the dimension and the facts.

Advisory checks (unresolved zones, duplicate readings, invalid statuses)
only report. Constraint checks (unique keys, required columns, foreign key,
text lengths) guard the load: the warehouse refuses to publish tables that
fail them.

Counts that need a shuffle group first and add up afterwards, so each check
is one pass with map-side combining; a hot spot or zone never concentrates
its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise import rules
from lotwise.functions import is_valid_status, text_too_long, try_parse_timestamp
from lotwise.operators import lookup_join


class QualityError(RuntimeError):
    """Raised when a strict check fails."""


DUPLICATE_KEY = ("event_timestamp", "spot_id")
#: Checks that only report; all others keep a load from being published.
ADVISORY = ("null_zone_id", "duplicate_readings", "invalid_status")


def advisory_counts(facts: DataFrame) -> DataFrame:
    """One row: null_zones, dupes, invalid and passed, from a single pass over the facts.

    Duplicates are surplus rows per (event_timestamp, spot_id): three equal
    keys count 2, NULL equals NULL, other columns do not matter.
    """
    per_key = facts.groupBy(*DUPLICATE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("zone_id").isNull()).alias("nz"),
        F.count_if(~is_valid_status("occupancy_status")).alias("inv"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("nz"), F.lit(0)).cast("long").alias("null_zones"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("dupes"),
        F.coalesce(F.sum("inv"), F.lit(0)).cast("long").alias("invalid"),
    )
    passed = (F.col("null_zones") == 0) & (F.col("dupes") == 0) & (F.col("invalid") == 0)
    return totals.withColumn("passed", passed)


def quality_gate(facts: DataFrame, strict: bool = False) -> DataFrame:
    """Verdict of the advisory checks; with ``strict`` a failed verdict raises QualityError."""
    verdict = advisory_counts(facts)
    if strict:
        row = verdict.first()
        if not row["passed"]:
            raise QualityError(
                f"quality gate failed: null_zones={row['null_zones']}, dupes={row['dupes']}, invalid={row['invalid']}"
            )
    return verdict


def check_null_keys(facts: DataFrame) -> DataFrame:
    """Facts whose zone could not be resolved."""
    return facts.agg(F.count_if(F.col("zone_id").isNull()).cast("long").alias("null_zone_ids"))


def check_duplicates(facts: DataFrame) -> DataFrame:
    """Surplus readings per (event_timestamp, spot_id); nothing is removed."""
    per_key = facts.groupBy(*DUPLICATE_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_readings"))


def check_domain(facts: DataFrame) -> DataFrame:
    """Facts whose status is NULL or not exactly one of the valid values."""
    return facts.agg(F.count_if(~is_valid_status("occupancy_status")).cast("long").alias("invalid_statuses"))


def _key_repeats(df: DataFrame, column: str, name: str) -> DataFrame:
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_value.agg(
        F.lit(name).alias("constraint_name"),
        F.count_if(F.col(column).isNotNull() & (F.col("n") > 1)).cast("long").alias("repeated_values"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
    )


def check_unique(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Uniqueness of zone_id, zone_name and fact id: repeated values and surplus rows."""
    parts = [
        _key_repeats(dim, "zone_id", "dim_zones.zone_id"),
        _key_repeats(dim, "zone_name", "dim_zones.zone_name"),
        _key_repeats(facts.select("id"), "id", "fact_occupancy.id"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


DIM_REQUIRED = ("zone_id", "zone_name", "total_capacity")
FACT_REQUIRED = ("id", "event_timestamp", "spot_id")


def _null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    pairs = ", ".join(f"'{table}.{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, nulls)")


def check_not_null(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """NULL count of every required column (fact zone_id is optional and not listed)."""
    return _null_counts(dim, "dim_zones", DIM_REQUIRED).unionByName(_null_counts(facts, "fact_occupancy", FACT_REQUIRED))


def check_foreign_key(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Non-NULL fact zone keys that name no zone, with how many facts carry each.

    The facts are reduced to one row per zone key before the anti join.
    """
    per_zone = facts.where(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(F.count(F.lit(1)).cast("long").alias("facts"))
    return per_zone.join(dim.select("zone_id"), "zone_id", "left_anti").select(F.col("zone_id").cast("int"), "facts")


def bad_load_timestamps(dim_source: DataFrame) -> DataFrame:
    """One row: dimension rows whose raw load_timestamp text is present but not a valid timestamp."""
    raw = F.col("load_timestamp")
    return dim_source.agg(F.count_if(raw.isNotNull() & try_parse_timestamp(raw).isNull()).cast("long").alias("violations"))


def check_types(dim: DataFrame, facts: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Values longer than their declared text limit, and unreadable load timestamps.

    ``dim_source`` is the register rows the dimension kept, with the raw
    load_timestamp text (see ``dimension.first_listings``).
    """
    dim_cols = [(n, c, lim) for n, c, lim in rules.TEXT_LIMITS if n.startswith("dim_zones.")]
    fact_cols = [(n, c, lim) for n, c, lim in rules.TEXT_LIMITS if n.startswith("fact_occupancy.")]

    def lengths(df: DataFrame, specs) -> DataFrame:
        counts = df.agg(*[F.count_if(text_too_long(c, lim)).cast("long").alias(c) for _, c, lim in specs])
        pairs = ", ".join(f"'{n}', {lim}, `{c}`" for n, c, lim in specs)
        return counts.selectExpr(f"stack({len(specs)}, {pairs}) as (column_name, max_length, violations)")

    stamps = bad_load_timestamps(dim_source).select(
        F.lit("dim_zones.load_timestamp").alias("column_name"), F.lit(None).cast("int").alias("max_length"), "violations"
    )
    out = lengths(dim, dim_cols).unionByName(lengths(facts, fact_cols)).unionByName(stamps)
    return out.select("column_name", F.col("max_length").cast("int"), F.col("violations").cast("long"))


def listed(counts: DataFrame, rows: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """(constraint, check_name, violations) from one row of counts."""
    parts = [F.struct(F.lit(name).alias("constraint"), F.lit(check).alias("check_name"), n.cast("long").alias("violations")) for name, check, n in rows]
    return counts.select(F.inline(F.array(*parts)))


def row_counts(table: str, limits: Sequence[tuple], required: Sequence[str]) -> dict[tuple[str, str], Column]:
    """Whether a row breaks each check that needs nothing but the row: required columns and text lengths."""
    nulls = {(f"not null {table}.{c}", "null_required"): F.col(c).isNull() for c in required}
    return nulls | {(f"length {name} <= {limit}", "too_long"): text_too_long(c, limit) for name, c, limit in limits}


def audit(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Every advisory and constraint check of the built tables: (constraint, check_name, violations).

    Repeated readings and repeated ids are grouped by their keys alone; all other checks of the facts are sums over one pass without a shuffle.
    """
    of = {table: [limit for limit in rules.TEXT_LIMITS if limit[0].startswith(f"{table}.")] for table in ("dim_zones", "fact_occupancy")}
    known = dim.select("zone_id").dropna().distinct().withColumn("__known", F.lit(True))
    broken = row_counts("fact_occupancy", of["fact_occupancy"], FACT_REQUIRED) | {
        ("facts without zone", "null_zone_id"): F.col("zone_id").isNull(),
        ("invalid statuses", "invalid_status"): ~is_valid_status("occupancy_status"),
        ("foreign key fact_occupancy.zone_id", "orphan_zone_id"): F.col("zone_id").isNotNull() & F.col("__known").isNull(),
    }
    flags = lookup_join(facts, known, ["zone_id"], "left").agg(*(F.count_if(flag).alias(f"__{n}") for n, flag in enumerate(broken.values())))
    found = listed(check_duplicates(facts), [("duplicate readings", "duplicate_readings", F.col("duplicate_readings"))])
    found = found.union(listed(flags, [(*name, F.col(f"__{n}")) for n, name in enumerate(broken)]))

    def surplus(column: str) -> Column:
        return F.count("*") - F.count_distinct(column) - F.max(F.col(column).isNull().cast("int"))

    broken = row_counts("dim_zones", of["dim_zones"], DIM_REQUIRED)
    counts = dim.agg(
        F.coalesce(surplus("zone_id"), F.lit(0)).alias("ids"), F.coalesce(surplus("zone_name"), F.lit(0)).alias("names"),
        *(F.count_if(flag).alias(f"__{n}") for n, flag in enumerate(broken.values())),
    )
    unique = [("unique dim_zones.zone_id", "dup_zone_id", F.col("ids")), ("unique dim_zones.zone_name", "dup_zone_name", F.col("names"))]
    found = found.union(listed(counts, [*unique, *((*name, F.col(f"__{n}")) for n, name in enumerate(broken))]))
    ids = _key_repeats(facts.select("id"), "id", "")
    return found.union(listed(ids, [("unique fact_occupancy.id", "dup_fact_id", F.col("surplus_rows"))]))


def quality_report(dim: DataFrame, facts: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Every advisory and constraint check in one table, with a pass flag per check."""
    stamps = listed(bad_load_timestamps(dim_source), [("load timestamps", "bad_load_timestamp", F.col("violations"))])
    sums = audit(dim, facts).union(stamps).groupBy("check_name").agg(F.sum("violations").alias("violations"))
    return sums.select("check_name", "violations", F.col("check_name").isin(*ADVISORY).alias("advisory"), (F.col("violations") == 0).alias("passed"))


def unmapped_sections(readings: DataFrame, sections: DataFrame, dim: DataFrame) -> DataFrame:
    """Readings that got no zone, grouped by raw section label, with the reason.

    Reasons: 'no section' (NULL label), 'unknown section' (no map entry has
    that exact label), 'target missing' (the entry's target is not a zone).
    Readings are counted per label first, so only one row per label meets
    the lookup.
    """
    from lotwise.plans.facts import lookup_status

    per_label = readings.groupBy(F.col("Parking_Lot_Section").alias("section")).agg(F.count(F.lit(1)).alias("readings"))
    status = lookup_status(sections, dim).select("section", "zone_id", F.lit(True).alias("in_map"))
    joined = lookup_join(per_label, status, ["section"], "left")
    unresolved = joined.where(F.col("zone_id").isNull())
    reason = (
        F.when(F.col("section").isNull(), "no section")
        .when(F.col("in_map").isNull(), "unknown section")
        .otherwise("target missing")
    )
    return unresolved.select("section", F.col("readings").cast("long"), reason.alias("reason"))


def duplicate_reading_groups(facts: DataFrame) -> DataFrame:
    """Every (event_timestamp, spot_id) held by more than one fact, for follow-up."""
    status = F.col("occupancy_status")
    grouped = facts.groupBy(*DUPLICATE_KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        (F.count_distinct(status) + F.max(status.isNull().cast("int"))).alias("statuses"),
        F.min("id").alias("first_id"),
    )
    return grouped.where(F.col("readings") > 1).select(
        "event_timestamp", "spot_id", F.col("readings").cast("long"), F.col("statuses").cast("long"), F.col("first_id").cast("long")
    )


def invalid_status_values(facts: DataFrame) -> DataFrame:
    """Invalid status values, exact text (NULL is one value), with their reading counts."""
    bad = facts.where(~is_valid_status("occupancy_status"))
    return bad.groupBy(F.col("occupancy_status").alias("status")).agg(F.count(F.lit(1)).cast("long").alias("readings"))


def require(violations: dict[str, int]) -> None:
    """Raise QualityError listing every non-zero constraint count."""
    failed = {k: v for k, v in violations.items() if v}
    if failed:
        raise QualityError("constraint violations: " + ", ".join(f"{k}: {v}" for k, v in sorted(failed.items())))
