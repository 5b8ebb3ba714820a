"""Warehouse reports over the fact table.

Per-zone reports aggregate the facts by ``zone_id`` first and only then join
the small dimension for names and capacities: the large table is reduced by
map-side partial aggregation (which also absorbs hot zones) and is never
joined row by row. Reports that count only facts with a matching zone but
are not keyed by zone use a size-checked semi join, broadcast while the
dimension is small, which filters the facts without shuffling them.

Rates here are exact percentages rounded half up to one decimal, as the
warehouse views compute them.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions import day_name, hour_of_day, hour_start, pct_half_up, period_label
from lotwise.operators import lookup_join


def _occupancy_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_events"),
        F.coalesce(F.sum("is_occupied"), F.lit(0)).cast("long").alias("occupied_events"),
    ]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_occupancy_pct", pct_half_up("occupied_events", "total_events"))


def with_matching_zone(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose zone_id names a zone of the dimension (size-checked semi join)."""
    return lookup_join(facts, dim, ["zone_id"], "left_semi")


def by_zone(facts: DataFrame, dim: DataFrame, keys: Sequence[Column], aggs: Sequence[Column]) -> DataFrame:
    """Aggregate facts with a zone per (zone_id, keys), then attach the zone's columns.

    Facts whose zone_id is NULL or names no zone drop out, as in an inner join.
    """
    grouped = facts.where(F.col("zone_id").isNotNull()).groupBy("zone_id", *keys).agg(*aggs)
    return lookup_join(grouped, dim, ["zone_id"], "inner")


def zone_occupancy(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Readings, occupied readings and rate per zone, highest rate first."""
    out = _with_rate(by_zone(facts, dim, [], _occupancy_aggs()))
    out = out.select("zone_name", "total_capacity", "total_events", "occupied_events", "avg_occupancy_pct")
    return out.orderBy(F.desc("avg_occupancy_pct"), F.asc("zone_name"))


def hourly_occupancy(facts: DataFrame) -> DataFrame:
    """Rate per wall-clock hour over all dates, from every fact (zone or not)."""
    out = facts.groupBy(hour_of_day("event_timestamp").alias("hour_of_day")).agg(*_occupancy_aggs())
    return _with_rate(out).select("hour_of_day", "total_events", "avg_occupancy_pct").orderBy("hour_of_day")


def peak_comparison(facts: DataFrame) -> DataFrame:
    """Peak against off-peak hours from every fact, peak first."""
    out = _with_rate(facts.groupBy("peak_hour_flag").agg(*_occupancy_aggs()))
    out = out.orderBy(F.desc("peak_hour_flag"))
    return out.select(period_label("peak_hour_flag").alias("period"), "total_events", "avg_occupancy_pct")


def zone_hour_occupancy(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Rate per zone and hour of day: the zone-by-hour heat map."""
    out = _with_rate(by_zone(facts, dim, [hour_of_day("event_timestamp").alias("hour_of_day")], _occupancy_aggs()))
    return out.select("zone_name", "hour_of_day", "total_events", "occupied_events", "avg_occupancy_pct")


def daily_zone_occupancy(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Rate per zone and calendar day."""
    day = F.to_date("event_timestamp").alias("event_date")
    out = _with_rate(by_zone(facts, dim, [day], _occupancy_aggs()))
    return out.select("zone_name", "event_date", "total_events", "occupied_events", "avg_occupancy_pct")


def zone_peak_comparison(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Peak against off-peak rate for every zone."""
    out = _with_rate(by_zone(facts, dim, [F.col("peak_hour_flag")], _occupancy_aggs()))
    return out.select("zone_name", period_label("peak_hour_flag").alias("period"), "total_events", "occupied_events", "avg_occupancy_pct")


def weekday_occupancy(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Rate by weekday name and hour of day, over facts with a zone."""
    keys = [day_name("event_timestamp").alias("day_of_week"), hour_of_day("event_timestamp").alias("hour_of_day")]
    out = with_matching_zone(facts, dim).groupBy(*keys).agg(*_occupancy_aggs())
    return _with_rate(out).select("day_of_week", "hour_of_day", "total_events", "occupied_events", "avg_occupancy_pct")


def vehicle_by_zone(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Readings and occupied readings per zone and exact vehicle type (NULL type left out)."""
    with_type = facts.where(F.col("vehicle_type").isNotNull())
    aggs = [F.count(F.lit(1)).alias("readings"), F.coalesce(F.sum("is_occupied"), F.lit(0)).cast("long").alias("occupied_events")]
    out = by_zone(with_type, dim, [F.col("vehicle_type")], aggs)
    return out.select("zone_name", "vehicle_type", "readings", "occupied_events")


def traffic_occupancy(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Rate per exact traffic level (NULL left out), over facts with a zone."""
    with_level = with_matching_zone(facts, dim).where(F.col("traffic_level").isNotNull())
    out = _with_rate(with_level.groupBy("traffic_level").agg(*_occupancy_aggs()))
    return out.select("traffic_level", "total_events", "occupied_events", "avg_occupancy_pct")


def payment_by_zone(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Paying readings, total and mean amount per zone; NULL and NaN amounts are not payments."""
    amount = F.col("payment_amount")
    valid = amount.isNotNull() & ~F.isnan(amount)
    aggs = [
        F.count_if(valid).alias("paid_readings"),
        F.sum(F.when(valid, amount)).alias("__total"),
    ]
    out = by_zone(facts, dim, [], aggs)
    total = F.coalesce(F.col("__total"), F.lit(0.0))
    avg = F.when(F.col("paid_readings") > 0, total / F.col("paid_readings"))
    return out.select(
        "zone_name",
        F.col("paid_readings").cast("long"),
        total.cast("double").alias("total_payment"),
        avg.cast("double").alias("avg_payment"),
    )


def duration_by_vehicle(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Readings and parking time per exact vehicle type, over facts with a zone."""
    with_type = with_matching_zone(facts, dim).where(F.col("vehicle_type").isNotNull())
    d = F.col("parking_duration_mins")
    out = with_type.groupBy("vehicle_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(d).alias("durations"),
        F.avg(d).alias("avg_duration"),
        F.max(d).alias("max_duration"),
    )
    return out.select(
        "vehicle_type",
        F.col("readings").cast("long"),
        F.col("durations").cast("long"),
        F.col("avg_duration").cast("double"),
        F.col("max_duration").cast("int"),
    )


def busiest_spots(facts: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` spots per zone by occupied readings, ties by spot id.

    The ``row_number() <= k`` filter lets Spark keep only a partial top k per
    task before the shuffle, so a zone with very many spots stays cheap.
    """
    per_spot = facts.where(F.col("zone_id").isNotNull()).groupBy("zone_id", "spot_id").agg(
        F.coalesce(F.sum("is_occupied"), F.lit(0)).cast("long").alias("occupied_events"),
        F.count(F.lit(1)).alias("readings"),
    )
    w = Window.partitionBy("zone_id").orderBy(F.desc("occupied_events"), F.asc_nulls_last("spot_id"))
    ranked = per_spot.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    out = lookup_join(ranked, dim, ["zone_id"], "inner")
    return out.select("zone_name", F.col("rank").cast("int"), "spot_id", "occupied_events", F.col("readings").cast("long"))


def current_spot_status(facts: DataFrame) -> DataFrame:
    """Latest fact of every spot: greatest event time, ties by greatest id.

    ``max(struct)`` is a plain aggregate, combined map-side, so a spot with
    many readings never gathers them in one task.
    """
    latest = F.max(F.struct("event_timestamp", "id", "zone_id", "occupancy_status", "is_occupied")).alias("__last")
    out = facts.groupBy("spot_id").agg(latest)
    return out.select(
        "spot_id",
        F.col("__last.id").alias("id"),
        F.col("__last.event_timestamp").alias("event_timestamp"),
        F.col("__last.zone_id").alias("zone_id"),
        F.col("__last.occupancy_status").alias("occupancy_status"),
        F.col("__last.is_occupied").alias("is_occupied"),
    )


def current_zone_occupancy(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Spots per zone whose latest reading lies in the zone, and how many of them are occupied."""
    spots = current_spot_status(facts).where(F.col("zone_id").isNotNull())
    per_zone = spots.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("spots_reporting"),
        F.count_if(F.col("is_occupied") == 1).alias("occupied_spots"),
    )
    out = lookup_join(per_zone, dim, ["zone_id"], "inner")
    return out.select("zone_name", "total_capacity", F.col("spots_reporting").cast("long"), F.col("occupied_spots").cast("long"))


def zone_hourly_series(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Readings and occupied readings per zone and clock hour over the whole period."""
    out = by_zone(facts, dim, [hour_start("event_timestamp").alias("hour_start")], _occupancy_aggs())
    return out.select("zone_name", "hour_start", "total_events", "occupied_events")


def approx_distinct_spots(facts: DataFrame, dim: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct spots per zone (HyperLogLog++, about 1 % standard error)."""
    aggs = [F.approx_count_distinct("spot_id", relative_sd).alias("distinct_spots")]
    out = by_zone(facts, dim, [], aggs)
    return out.select("zone_name", F.col("distinct_spots").cast("double"))


def approx_duration_quantiles(facts: DataFrame, dim: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of parking duration per zone.

    ``percentile_approx`` merges mergeable sketches, so a hot zone is
    summarised map-side; its rank error is at most n / ``accuracy``.
    """
    d = F.col("parking_duration_mins")
    with_duration = facts.where(d.isNotNull())
    aggs = [
        F.count(F.lit(1)).alias("durations"),
        F.percentile_approx(d, [0.5, 0.9], accuracy).alias("__q"),
    ]
    out = by_zone(with_duration, dim, [], aggs)
    return out.select(
        "zone_name",
        F.col("durations").cast("long"),
        F.col("__q")[0].cast("int").alias("median_duration"),
        F.col("__q")[1].cast("int").alias("p90_duration"),
    )


def spot_turnover(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """How often spots switch between occupied and vacant, per zone and calendar day.

    The readings of each spot are taken in (event_timestamp, id) order. A
    turnover is a reading whose occupied flag differs from the spot's previous
    reading; it counts for that reading's zone and day. ``readings`` is the
    zone's readings that day, so turnovers / readings is a churn rate.

    A spot's sequence is cut into clock-hour chunks: changes inside a chunk
    come from a window over that chunk alone, and the change at each chunk
    boundary from a second, small window over the chunks' first and last
    flags. A spot with a third of all readings is thus spread over as many
    tasks as it has hours, and no task holds more than one spot-hour.
    """
    f = facts.select("id", "spot_id", "event_timestamp", "zone_id", "is_occupied").withColumn(
        "chunk", hour_start("event_timestamp")
    )
    in_chunk = Window.partitionBy("spot_id", "chunk").orderBy("event_timestamp", "id")
    f = f.withColumn("prev", F.lag("is_occupied").over(in_chunk)).withColumn("pos", F.row_number().over(in_chunk))
    last = f.groupBy("spot_id", "chunk").agg(F.max(F.struct("event_timestamp", "id", "is_occupied")).alias("__last"))
    across = Window.partitionBy("spot_id").orderBy("chunk")
    boundary = last.select(
        "spot_id", "chunk", F.lag(F.col("__last.is_occupied")).over(across).alias("prev_chunk_flag")
    )
    firsts = f.where(F.col("pos") == 1).join(boundary, ["spot_id", "chunk"], "inner")
    changed_first = F.coalesce(F.col("prev_chunk_flag") != F.col("is_occupied"), F.lit(False))
    changed_inside = F.coalesce(F.col("prev") != F.col("is_occupied"), F.lit(False))
    flagged = f.where(F.col("pos") > 1).select("zone_id", "event_timestamp", changed_inside.alias("changed")).unionByName(
        firsts.select("zone_id", "event_timestamp", changed_first.alias("changed"))
    )
    per_day = [F.to_date("event_timestamp").alias("event_date")]
    aggs = [F.count(F.lit(1)).alias("readings"), F.count_if("changed").alias("turnovers")]
    out = by_zone(flagged, dim, per_day, aggs)
    return out.select("zone_name", "event_date", F.col("readings").cast("long"), F.col("turnovers").cast("long"))


def payment_by_hour(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Payments per zone and hour of day, with refunds (negative amounts) counted apart.

    Amounts that are NULL or NaN are not payments. ``total_payment`` adds
    every amount, refunds included; ``refund_total`` adds the negative ones
    only (0.0 when there are none).
    """
    amount = F.col("payment_amount")
    valid = amount.isNotNull() & ~F.isnan(amount)
    refund = valid & (amount < 0)
    aggs = [
        F.count_if(valid).alias("paid_readings"),
        F.coalesce(F.sum(F.when(valid, amount)), F.lit(0.0)).alias("total_payment"),
        F.count_if(refund).alias("refunds"),
        F.coalesce(F.sum(F.when(refund, amount)), F.lit(0.0)).alias("refund_total"),
    ]
    out = by_zone(facts, dim, [hour_of_day("event_timestamp").alias("hour_of_day")], aggs)
    return out.select(
        "zone_name",
        "hour_of_day",
        F.col("paid_readings").cast("long"),
        F.col("total_payment").cast("double"),
        F.col("refunds").cast("long"),
        F.col("refund_total").cast("double"),
    )


def zone_utilisation(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Occupied spot-hours per zone and day, against the hours that the zone's capacity offers.

    A fact's status holds until its spot's next fact and belongs to the fact's own zone; the last
    fact of a spot opens no interval. Intervals are split at midnight, and every day has 24 hours.
    """
    in_order = Window.partitionBy("spot_id").orderBy("event_timestamp", "id")
    opened = facts.select("zone_id", "is_occupied", "event_timestamp", F.lead("event_timestamp").over(in_order).alias("until"))
    opened = opened.where("zone_id is not null and until > event_timestamp")
    days = F.sequence(F.to_date("event_timestamp"), F.to_date("until"))
    split = opened.withColumn("event_date", F.explode(days)).selectExpr(
        "zone_id", "is_occupied", "event_date",
        "least(until, cast(date_add(event_date, 1) as timestamp_ntz)) - greatest(event_timestamp, cast(event_date as timestamp_ntz)) as held",
    )
    seconds = F.expr("cast(cast(held as interval second) as decimal(20, 6))")
    held = split.select("zone_id", "is_occupied", "event_date", seconds.alias("seconds")).where("seconds > 0")
    hours = F.sum(F.col("seconds") * F.col("is_occupied")).cast("double") / 3600
    out = by_zone(held, dim, ["event_date"], [hours.alias("occupied_spot_hours")])
    share = 100 * F.col("occupied_spot_hours") / (24 * F.col("total_capacity"))
    return out.select("zone_name", "event_date", "total_capacity", "occupied_spot_hours", share.alias("utilisation_pct"))


def period_comparison(facts: DataFrame, dim: DataFrame, last_day: datetime.date, days: int = 7) -> DataFrame:
    """Each zone's occupancy in the ``days`` days up to ``last_day``, and in as many days before.

    ``facts`` are those of both periods; the caller reads no others.
    """
    current = F.to_date("event_timestamp") > F.lit(last_day - datetime.timedelta(days=days))
    sums = []
    for name, inside in (("current", current), ("previous", ~current)):
        sums.append(F.count_if(inside).alias(f"{name}_events"))
        sums.append(F.coalesce(F.sum(F.when(inside, F.col("is_occupied"))), F.lit(0)).alias(f"{name}_occupied"))
    out = by_zone(facts, dim, [], sums)
    for name in ("current", "previous"):
        out = out.withColumn(f"{name}_pct", pct_half_up(f"{name}_occupied", f"{name}_events"))
    columns = [f"{name}_{what}" for name in ("current", "previous") for what in ("events", "occupied", "pct")]
    change = F.round(F.col("current_pct") - F.col("previous_pct"), 1)
    return out.select("zone_name", *columns, change.alias("change_points"))
