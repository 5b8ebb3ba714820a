"""Structured Streaming jobs over the sensor readings.

Readings arrive as Parquet files in a landing folder; each micro-batch
takes the next files in arrival order (``files_per_batch``), so file
position (``src_row``) grows from batch to batch. The section map and the
zone dimension are static and joined to the stream.

* ``start_fact_ingest`` appends occupancy facts with gap-free ids that
  continue across batches and restarts.
* ``start_zone_occupancy`` and ``start_quality_monitor`` keep running totals
  in Spark's state store (checkpointed, so they survive restarts); the monitor
  stores the pairs it has seen as files.
* ``start_hourly_windows`` and ``start_late_readings`` compare every reading
  against the event-time front: the greatest event time of all earlier
  readings, including earlier readings of the same batch. Spark's watermark
  only moves between batches, so the front is computed explicitly.
* ``start_dedup`` drops re-sent copies, keeping the first arrival.

Every sink is idempotent through ``BatchLog``, and every job takes a
checkpoint folder: stopping a query and starting it again with the same
folders continues where it stopped, with no reading lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotwise import schemas
from lotwise.functions import hour_start, is_valid_status, occupied_flag, pct_half_up, peak_flag, with_event_time
from lotwise.operators import lookup_join, running_max_before
from lotwise.plans.facts import build_fact_occupancy, section_zone_keys
from lotwise.streaming.progress import BatchLog


def reading_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Sensor readings landing as Parquet files in ``folder``, oldest files first."""
    return (
        spark.readStream.schema(schemas.RAW_READINGS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def unnumbered_facts(readings: DataFrame, sections: DataFrame, dim: DataFrame) -> DataFrame:
    """Readings as facts without ids (a stream cannot number rows); keeps ``src_row``."""
    keyed = lookup_join(readings, section_zone_keys(sections, dim), ["Parking_Lot_Section"], "left")
    keyed = with_event_time(keyed, "Timestamp", "event_timestamp")
    ts = F.col("event_timestamp")
    return keyed.select(
        "src_row",
        ts,
        F.col("zone_id").cast("int"),
        F.col("Parking_Spot_ID").cast("int").alias("spot_id"),
        F.col("Occupancy_Status").alias("occupancy_status"),
        occupied_flag("Occupancy_Status").alias("is_occupied"),
        peak_flag(ts).alias("peak_hour_flag"),
    )


# -- fact ingest ---------------------------------------------------------------------
def start_fact_ingest(
    readings: DataFrame,
    sections: DataFrame,
    dim: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Append every reading as a fact; ids continue from the last committed batch."""
    spark = readings.sparkSession
    log = BatchLog(spark, f"{table_dir}/_log")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        done, previous = log.around(batch_id)
        if done is not None:
            return
        offset = previous["first_id"] + previous["rows"] - 1 if previous is not None else 0
        batch = batch.persist()
        facts = build_fact_occupancy(batch, sections, dim).withColumn("id", F.col("id") + F.lit(offset))
        path = log.output_folder(f"{table_dir}/data", batch_id)
        facts.write.mode("errorifexists").parquet(path)
        rows = spark.read.parquet(path).count()
        batch.unpersist()
        log.record(batch_id, path=path, first_id=offset + 1, rows=rows)

    writer = readings.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def read_ingested_facts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The facts appended by ``start_fact_ingest`` so far."""
    paths = BatchLog(spark, f"{table_dir}/_log").paths()
    if not paths:
        return spark.createDataFrame([], schemas.FACT_OCCUPANCY)
    return spark.read.schema(schemas.FACT_OCCUPANCY).parquet(*paths).select(*schemas.FACT_COLUMNS)


# -- running totals in the state store ----------------------------------------------
def _snapshot_sink(spark: SparkSession, out_dir: str):
    log = BatchLog(spark, f"{out_dir}/_log")

    def write(batch: DataFrame, batch_id: int) -> None:
        if log.entry(batch_id) is not None:
            return
        path = log.output_folder(f"{out_dir}/snapshots", batch_id)
        batch.write.mode("errorifexists").parquet(path)
        log.record(batch_id, path=path)

    return write


def _latest_snapshot(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    last = BatchLog(spark, f"{out_dir}/_log").latest()
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(last["path"])


def start_zone_occupancy(
    readings: DataFrame,
    sections: DataFrame,
    dim: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Running readings and occupied readings per zone, kept in the state store."""
    facts = unnumbered_facts(readings, sections, dim).where(F.col("zone_id").isNotNull())
    totals = facts.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.sum("is_occupied").cast("long").alias("occupied_events"),
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_sink(readings.sparkSession, out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()


def zone_occupancy_now(spark: SparkSession, out_dir: str, dim: DataFrame) -> DataFrame:
    """Current per-zone totals of ``start_zone_occupancy`` with names, capacity and rate."""
    snap = _latest_snapshot(spark, out_dir, "zone_id int, total_events long, occupied_events long")
    joined = lookup_join(snap, dim, ["zone_id"], "inner")
    out = joined.select(
        "zone_name",
        "total_capacity",
        F.col("total_events").cast("long"),
        F.col("occupied_events").cast("long"),
        pct_half_up("occupied_events", "total_events").alias("avg_occupancy_pct"),
    )
    return out.orderBy(F.desc("avg_occupancy_pct"), "zone_name")


def start_quality_monitor(
    readings: DataFrame,
    sections: DataFrame,
    dim: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> list[StreamingQuery]:
    """Running advisory counts: totals in one query, distinct (time, spot) pairs in another.

    Duplicates are counted against every earlier reading. The pairs seen so far are
    stored as files and compared with each batch, so they don't have to fit into a state store.
    """
    spark = readings.sparkSession
    facts = unnumbered_facts(readings, sections, dim)
    totals = facts.agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("zone_id").isNull()).alias("null_zones"),
        F.count_if(~is_valid_status("occupancy_status")).alias("invalid"),
    )
    pairs = with_event_time(readings, "Timestamp", "event_timestamp").select("event_timestamp", F.col("Parking_Spot_ID").cast("int").alias("spot_id"))
    totals_writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_sink(spark, f"{out_dir}/totals"))
        .option("checkpointLocation", f"{checkpoint_dir}/totals")
    )
    pairs_writer = (
        pairs.writeStream.foreachBatch(_new_pair_sink(spark, f"{out_dir}/seen_pairs"))
        .option("checkpointLocation", f"{checkpoint_dir}/seen_pairs")
    )
    return [_trigger(w, available_now, interval).start() for w in (totals_writer, pairs_writer)]


def _new_pair_sink(spark: SparkSession, out_dir: str):
    """foreachBatch sink that stores the (event time, spot) pairs no earlier batch had, and logs how many are known.

    Equal pairs have equal times, so only stored pairs of the batch's own time span are read again.
    """
    log = BatchLog(spark, f"{out_dir}/_log")

    def write(batch: DataFrame, batch_id: int) -> None:
        done, previous = log.around(batch_id)
        if done is not None:
            return
        arrived, earlier = batch.withColumn("__known", F.lit(False)), log.paths()
        if earlier:
            # Passed as text: a Python datetime literal would be read in the local time zone.
            time = F.col("event_timestamp")
            low, high = (F.lit(v).cast("timestamp_ntz") for v in batch.agg(F.min(time).cast("string"), F.max(time).cast("string")).first())
            stored = spark.read.schema(batch.schema).parquet(*earlier).where(time.isNull() | time.between(low, high))
            arrived = arrived.union(stored.withColumn("__known", F.lit(True)))
        fresh = arrived.groupBy(*batch.columns).agg(F.max("__known").alias("__known")).where(~F.col("__known"))
        path = log.output_folder(f"{out_dir}/data", batch_id)
        fresh.select(*batch.columns).write.mode("errorifexists").parquet(path)
        known = previous["rows"] if previous is not None else 0
        log.record(batch_id, path=path, rows=known + spark.read.schema(batch.schema).parquet(path).count())

    return write


def quality_now(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current advisory verdict of ``start_quality_monitor``."""
    totals = _latest_snapshot(spark, f"{out_dir}/totals", "readings long, null_zones long, invalid long")
    t = totals.first()
    pairs = BatchLog(spark, f"{out_dir}/seen_pairs/_log").latest()
    readings = t["readings"] if t else 0
    row = (
        int(t["null_zones"]) if t else 0,
        int(readings - (pairs["rows"] if pairs is not None else 0)),
        int(t["invalid"]) if t else 0,
    )
    out = spark.createDataFrame([row], "null_zones long, dupes long, invalid long")
    passed = (F.col("null_zones") == 0) & (F.col("dupes") == 0) & (F.col("invalid") == 0)
    return out.withColumn("passed", passed)


# -- event-time front ---------------------------------------------------------------
def with_front(batch: DataFrame, previous_front: dt.datetime | None) -> DataFrame:
    """Add ``front``: the greatest event time among all readings with a smaller ``src_row``.

    ``previous_front`` carries the front of all earlier batches.
    """
    inside = running_max_before(batch, "src_row", "event_timestamp", "__front_in_batch")
    # Passed as text: a Python datetime literal would be read in the local time zone.
    text = previous_front.isoformat(sep=" ") if previous_front is not None else None
    before = F.lit(text).cast("timestamp_ntz")
    return inside.withColumn("front", F.greatest(before, F.col("__front_in_batch"))).drop("__front_in_batch")


def _event_times(readings: DataFrame) -> DataFrame:
    return with_event_time(readings, "Timestamp", "event_timestamp").select("src_row", "event_timestamp")


def _front_sink(spark: SparkSession, out_dir: str, transform):
    """foreachBatch sink that adds the front, writes ``transform(batch)`` and logs the new front."""
    log = BatchLog(spark, f"{out_dir}/_log")

    def write(batch: DataFrame, batch_id: int) -> None:
        done, previous = log.around(batch_id)
        if done is not None:
            return
        front = previous["front"] if previous is not None else None
        batch = batch.persist()
        batch_max = batch.agg(F.max("event_timestamp")).first()[0]
        out = transform(with_front(batch, front))
        path = log.output_folder(f"{out_dir}/data", batch_id)
        out.write.mode("errorifexists").parquet(path)
        batch.unpersist()
        new_front = max((v for v in (front, batch_max) if v is not None), default=None)
        log.record(batch_id, path=path, front=new_front)

    return write


def start_late_readings(
    readings: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    threshold_minutes: int = 120,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Flag readings more than ``threshold_minutes`` behind the event-time front."""
    spark = readings.sparkSession

    def late(batch: DataFrame) -> DataFrame:
        # A difference of zone-free timestamps; functions on instants would apply the session's time zone.
        lateness = F.expr("CAST(front - event_timestamp AS INTERVAL MINUTE)")
        flagged = batch.where(F.col("front").isNotNull() & (F.col("event_timestamp") < F.col("front") - F.expr(f"INTERVAL {threshold_minutes} MINUTES")))
        return flagged.select("src_row", "event_timestamp", "front", lateness.cast("long").alias("lateness_minutes"))

    writer = _event_times(readings).writeStream.foreachBatch(_front_sink(spark, out_dir, late)).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def late_readings_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    paths = BatchLog(spark, f"{out_dir}/_log").paths()
    schema = "src_row long, event_timestamp timestamp_ntz, front timestamp_ntz, lateness_minutes long"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def start_hourly_windows(
    readings: DataFrame,
    sections: DataFrame,
    dim: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    allowed_lateness_days: int = 11,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Hourly event-time windows per zone; readings later than the allowance are dropped.

    Each batch appends partial counts per (zone, window); readers add the
    partials up, so a late reading simply lands in its window's total.
    """
    spark = readings.sparkSession
    facts = unnumbered_facts(readings, sections, dim).select("src_row", "event_timestamp", "zone_id", "is_occupied")

    def counted(batch: DataFrame) -> DataFrame:
        limit = F.col("front") - F.expr(f"INTERVAL {allowed_lateness_days} DAYS")
        kept = batch.where(F.col("front").isNull() | (F.col("event_timestamp") >= limit))
        kept = kept.where(F.col("zone_id").isNotNull())
        return kept.groupBy("zone_id", hour_start("event_timestamp").alias("window_start")).agg(
            F.count(F.lit(1)).alias("total_events"), F.sum("is_occupied").cast("long").alias("occupied_events")
        )

    writer = facts.writeStream.foreachBatch(_front_sink(spark, out_dir, counted)).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def hourly_windows_so_far(spark: SparkSession, out_dir: str, dim: DataFrame) -> DataFrame:
    """Window totals per zone from the partial counts written so far."""
    paths = BatchLog(spark, f"{out_dir}/_log").paths()
    schema = "zone_id int, window_start timestamp_ntz, total_events long, occupied_events long"
    parts = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    totals = parts.groupBy("zone_id", "window_start").agg(
        F.sum("total_events").cast("long").alias("total_events"), F.sum("occupied_events").cast("long").alias("occupied_events")
    )
    joined = lookup_join(totals, dim, ["zone_id"], "inner")
    return joined.select(
        "zone_name",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz").alias("window_end"),
        "total_events",
        "occupied_events",
    )


# -- de-duplication -----------------------------------------------------------------
def start_dedup(
    readings: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Keep the first arrival of every reading; later exact copies (all columns but src_row) are dropped.

    What was kept so far is the memory of the job: each batch is grouped together with the kept readings
    of its own time span, since copies have equal times. So nothing has to fit into a state store.
    """
    spark = readings.sparkSession
    log = BatchLog(spark, f"{out_dir}/_log")
    value_cols = [c for c in schemas.RAW_READING_COLUMNS if c != "src_row"]
    # Grouping turns -0.0 into 0.0, so numbers are taken from the first arrival itself.
    numbers = [f.name for f in schemas.RAW_READINGS if f.dataType.typeName() == "double"]
    keys = [F.col(c).alias(f"__k_{c}" if c in numbers else c) for c in value_cols]
    first = [F.min("src_row").alias("src_row"), *(F.min_by(c, "src_row").alias(c) for c in numbers)]

    def write(batch: DataFrame, batch_id: int) -> None:
        if log.entry(batch_id) is not None:
            return
        arrived, earlier = batch.withColumn("__known", F.lit(False)), log.paths()
        if earlier:
            low, high = batch.agg(F.min("Timestamp"), F.max("Timestamp")).first()
            same_span = F.col("Timestamp").isNull() | F.col("Timestamp").between(F.lit(low), F.lit(high))
            kept = spark.read.schema(schemas.RAW_READINGS).parquet(*earlier).where(same_span)
            arrived = arrived.unionByName(kept.withColumn("__known", F.lit(True)))
        fresh = arrived.groupBy(*keys).agg(*first, F.max("__known").alias("__known")).where(~F.col("__known"))
        path = log.output_folder(f"{out_dir}/data", batch_id)
        fresh.select(*schemas.RAW_READING_COLUMNS).write.mode("errorifexists").parquet(path)
        log.record(batch_id, path=path)

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def deduplicated_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    paths = BatchLog(spark, f"{out_dir}/_log").paths()
    if not paths:
        return spark.createDataFrame([], schemas.RAW_READINGS)
    return spark.read.schema(schemas.RAW_READINGS).parquet(*paths).select(*schemas.RAW_READING_COLUMNS)
