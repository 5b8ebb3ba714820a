"""Forecast of hourly occupancy, learnt from the readings before the forecast period.

The expected share of occupied readings starts as one number for all zones and hours. Then effects are
added one after the other: peak hours, hour of day, hour and weekday, zone, and hour within the zone. Each
is what the history shows beyond what was expected so far, drawn towards zero: the fewer readings a zone or
hour has, and the less such groups differ beyond chance, the more. So a zone without history gets the usual
course of a day, and a busy one its own.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import hour_of_day, hour_start
from lotwise.operators import lookup_join
from lotwise.plans.reports import with_matching_zone
from lotwise.sources.storage import stored

#: Effects in the order in which they are learnt, each by the columns that tell its groups apart.
EFFECTS = (("peak_hour_flag",), ("hour",), ("weekday", "hour"), ("zone_id",), ("zone_id", "hour"))
#: Share expected where there is no history at all.
UNKNOWN = 0.5


def as_share(expected: str = "expected") -> Column:
    """The expected share, kept between 0 and 1; added effects can lead a little beyond."""
    return F.least(F.greatest(F.col(expected), F.lit(0.0)), F.lit(1.0))


def with_effect(cells: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``cells`` with the effect of the groups ``keys`` added to what is expected.

    A group's surplus is known up to chance, whose variance follows from the expected shares. What the surpluses vary
    beyond that is the variance of the effect itself. Both together say how far to trust a single group.
    """
    chance = F.col("events") * as_share() * (1 - as_share())
    surplus = F.col("occupied") - F.col("events") * F.col("expected")
    groups = cells.where("events > 0").groupBy(*keys).agg(
        F.sum("events").alias("n"), F.sum(surplus).alias("surplus"), F.sum(chance).alias("chance")
    )
    variance = groups.agg(F.try_divide(F.sum(F.col("surplus") ** 2 - F.col("chance")), F.sum(F.col("n").cast("double") ** 2))).first()[0]
    if not variance or variance <= 0:
        return cells
    trusted = F.col("n") * variance / (F.col("n") ** 2 * variance + F.col("chance"))
    effects = groups.select(*keys, (F.col("surplus") * trusted).alias("effect"))
    joined = lookup_join(cells, effects, keys, "left")
    return joined.withColumn("expected", F.col("expected") + F.coalesce("effect", F.lit(0.0))).select(*cells.columns)


def occupancy_forecast(facts: DataFrame, dim: DataFrame, days: int = 7) -> DataFrame:
    """Each zone's readings, occupied readings and forecast share for every hour of the last ``days`` days.

    The period ends with the date of the latest reading that has a zone. Everything before it is history, and
    nothing else is learnt from.
    """
    hourly = with_matching_zone(facts, dim).groupBy("zone_id", hour_start("event_timestamp").alias("hour_start"), "peak_hour_flag")
    hourly = stored(hourly.agg(F.count("*").alias("total_events"), F.sum("is_occupied").alias("occupied_events")), "hourly")
    last = hourly.agg(F.to_date(F.max("hour_start"))).first()[0] or datetime.date.today()
    past = F.col("hour_start") < F.lit(last - datetime.timedelta(days=days - 1)).cast("timestamp_ntz")

    hourly = hourly.withColumns({"hour": hour_of_day("hour_start"), "weekday": F.weekday("hour_start")})
    place = ["zone_id", "peak_hour_flag", "weekday", "hour"]
    counted = {"events": "total_events", "occupied": "occupied_events"}
    cells = hourly.groupBy(*place).agg(*(F.coalesce(F.sum(F.when(past, F.col(c))), F.lit(0)).alias(name) for name, c in counted.items()))
    overall = hourly.where(past).agg(F.try_divide(F.sum("occupied_events"), F.sum("total_events"))).first()[0]
    cells = stored(cells.withColumn("expected", F.lit(UNKNOWN if overall is None else overall)), "expected")
    for keys in EFFECTS:
        cells = stored(with_effect(cells, keys), "expected")

    ahead = hourly.where(~past).join(cells.select(*place, as_share().alias("predicted_rate")), place)
    named = lookup_join(ahead, dim.select("zone_id", "zone_name"), ["zone_id"], "inner")
    return named.select("zone_name", "hour_start", F.col("total_events").cast("long"), F.col("occupied_events").cast("long"), "predicted_rate")
