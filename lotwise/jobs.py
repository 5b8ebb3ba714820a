"""Runnable jobs: each takes a SparkSession and the folder holding the raw
Parquet inputs (``zone_capacity``, ``section_map``, ``sensor_readings``) and
returns a DataFrame.

Jobs that write (the load, exports, JDBC, clustered storage) put their output
under the session's shared folder (``spark.checkpoint.dir``, else the SQL
warehouse folder) unless an output folder is given.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise import schemas
from lotwise.plans import dashboard, quality, reports
from lotwise.plans.dimension import build_dim_zones as _build_dim
from lotwise.plans.dimension import first_listings
from lotwise.plans.dimension import zone_name_conflicts as _zone_name_conflicts
from lotwise.plans.dimension import zone_rejects as _zone_rejects
from lotwise.plans.facts import build_fact_occupancy as _build_facts
from lotwise.plans.facts import lookup_missing as _lookup_missing
from lotwise.plans.facts import lookup_status as _lookup_status
from lotwise.plans.facts import star_join as _star_join
from lotwise.plans.forecast import occupancy_forecast as _occupancy_forecast
from lotwise.plans.repair import repair_readings as _repair_readings
from lotwise.plans.suggestions import lookup_suggestions as _lookup_suggestions
from lotwise.plans.warehouse import (
    Warehouse,
    partitions_for,
    restart_load,
    view_row_counts,
)
from lotwise.plans.warehouse import run_etl as _run_etl
from lotwise.sources.csv import read_csv, read_csv_export, write_csv_export
from lotwise.sources.storage import new_version_id, shared_root, stored
from lotwise.sources.tables import RawInputs, read_inputs


def default_warehouse(spark: SparkSession, root: str | None = None, database: str = "lotwise") -> Warehouse:
    """The warehouse under ``root``, or under the session's shared folder."""
    return Warehouse(spark, root or f"{shared_root(spark)}/lotwise/warehouse", database)


def built(spark: SparkSession, source_dir: str) -> tuple[RawInputs, DataFrame, DataFrame]:
    """Raw inputs, the zone dimension and the facts built from them.

    The dimension is read by several joins of one job, so it is stored once; Spark then also
    knows its size.
    """
    inputs = read_inputs(spark, source_dir)
    dim = stored(_build_dim(inputs.zones), "dim_zones")
    facts = _build_facts(inputs.readings, inputs.sections, dim)
    return inputs, dim, facts


# -- builds -------------------------------------------------------------------------
def build_dim_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The zone dimension cleaned from the register."""
    return _build_dim(read_inputs(spark, source_dir).zones)


def build_fact_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sensor reading as an occupancy fact."""
    return built(spark, source_dir)[2]


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts with their zone's name and capacity."""
    _, dim, facts = built(spark, source_dir)
    return _star_join(facts, dim)


def zone_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register rows left out of the dimension, with the reason."""
    return _zone_rejects(read_inputs(spark, source_dir).zones)


def zone_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names listed more than once in the register, with the listing kept."""
    return _zone_name_conflicts(read_inputs(spark, source_dir).zones)


def lookup_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Section map entries whose target is not a zone."""
    inputs = read_inputs(spark, source_dir)
    return _lookup_missing(inputs.sections, _build_dim(inputs.zones))


def lookup_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every section map entry, found or not found."""
    inputs = read_inputs(spark, source_dir)
    return _lookup_status(inputs.sections, _build_dim(inputs.zones))


def lookup_suggestions(spark: SparkSession, source_dir: str, max_distance: int = 2) -> DataFrame:
    """Section map entries whose target is not a zone, each with the closest zone names."""
    inputs = read_inputs(spark, source_dir)
    return _lookup_suggestions(inputs.sections, _build_dim(inputs.zones), max_distance)


def raw_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` readings in file order (a top-n, planned as TakeOrderedAndProject)."""
    readings = read_inputs(spark, source_dir).readings
    return readings.orderBy("src_row").limit(n)


# -- warehouse reports --------------------------------------------------------------
def zone_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which zones are most occupied: readings, occupied readings and exact rate per zone, highest first."""
    _, dim, facts = built(spark, source_dir)
    return reports.zone_occupancy(facts, dim)


def hourly_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy rate per hour of day over all dates, counting facts with and without a zone."""
    return reports.hourly_occupancy(built(spark, source_dir)[2])


def peak_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peak hours against off-peak hours, counting facts with and without a zone."""
    return reports.peak_comparison(built(spark, source_dir)[2])


def _with_dim(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        _, dim, facts = built(spark, source_dir)
        return fn(facts, dim)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


zone_hour_occupancy = _with_dim(reports.zone_hour_occupancy)
daily_zone_occupancy = _with_dim(reports.daily_zone_occupancy)
zone_peak_comparison = _with_dim(reports.zone_peak_comparison)
weekday_occupancy = _with_dim(reports.weekday_occupancy)
vehicle_by_zone = _with_dim(reports.vehicle_by_zone)
traffic_occupancy = _with_dim(reports.traffic_occupancy)
payment_by_zone = _with_dim(reports.payment_by_zone)
duration_by_vehicle = _with_dim(reports.duration_by_vehicle)
current_zone_occupancy = _with_dim(reports.current_zone_occupancy)
zone_hourly_series = _with_dim(reports.zone_hourly_series)
approx_distinct_spots = _with_dim(reports.approx_distinct_spots)
approx_duration_quantiles = _with_dim(reports.approx_duration_quantiles)
spot_turnover = _with_dim(reports.spot_turnover)
payment_by_hour = _with_dim(reports.payment_by_hour)


def busiest_spots(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` spots per zone by occupied readings."""
    _, dim, facts = built(spark, source_dir)
    return reports.busiest_spots(facts, dim, k)


def current_spot_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest fact of every spot."""
    return reports.current_spot_status(built(spark, source_dir)[2])


# -- quality ------------------------------------------------------------------------
def quality_gate(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Verdict of the advisory checks; with ``strict`` a failed verdict fails the job."""
    return quality.quality_gate(built(spark, source_dir)[2], strict=strict)


def check_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose zone could not be resolved."""
    return quality.check_null_keys(built(spark, source_dir)[2])


def check_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus readings per spot and event time."""
    return quality.check_duplicates(built(spark, source_dir)[2])


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose status is not exactly one of the two valid values."""
    return quality.check_domain(built(spark, source_dir)[2])


check_unique = _with_dim(lambda facts, dim: quality.check_unique(dim, facts))
check_unique.__name__, check_unique.__doc__ = "check_unique", quality.check_unique.__doc__
check_not_null = _with_dim(lambda facts, dim: quality.check_not_null(dim, facts))
check_not_null.__name__, check_not_null.__doc__ = "check_not_null", quality.check_not_null.__doc__
check_foreign_key = _with_dim(lambda facts, dim: quality.check_foreign_key(dim, facts))
check_foreign_key.__name__, check_foreign_key.__doc__ = "check_foreign_key", quality.check_foreign_key.__doc__


def check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values longer than their declared limit, and unreadable load timestamps."""
    inputs, dim, facts = built(spark, source_dir)
    return quality.check_types(dim, facts, first_listings(inputs.zones))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every advisory and constraint check with its violations and a pass flag."""
    inputs, dim, facts = built(spark, source_dir)
    return quality.quality_report(dim, facts, first_listings(inputs.zones))


def unmapped_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings without a zone, grouped by raw section label, with the reason."""
    inputs = read_inputs(spark, source_dir)
    return quality.unmapped_sections(inputs.readings, inputs.sections, _build_dim(inputs.zones))


def duplicate_reading_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (event time, spot) held by more than one fact."""
    return quality.duplicate_reading_groups(built(spark, source_dir)[2])


def invalid_status_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid status values and how often each occurs."""
    return quality.invalid_status_values(built(spark, source_dir)[2])


# -- dashboard ----------------------------------------------------------------------
def dashboard_frame(
    spark: SparkSession, source_dir: str, zones: Sequence[str] | None = None, status: str = dashboard.ALL_STATUSES
) -> DataFrame:
    """The joined, filtered dashboard frame."""
    _, dim, facts = built(spark, source_dir)
    return dashboard.dashboard_frame(facts, dim, zones, status)


def _panel(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(dashboard_frame(spark, source_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


kpi_summary = _panel(dashboard.kpi_summary)
zone_rate = _panel(dashboard.zone_rate)
vehicle_counts = _panel(dashboard.vehicle_counts)
hourly_rate = _panel(dashboard.hourly_rate)
peak_rate = _panel(dashboard.peak_rate)
capacity_vs_demand = _panel(dashboard.capacity_vs_demand)
traffic_counts = _panel(dashboard.traffic_counts)
event_detail = _panel(dashboard.event_detail)


def distinct_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zones that have readings, before any dashboard filter."""
    _, dim, facts = built(spark, source_dir)
    return dashboard.distinct_zones(facts, dim)


def dashboard_refresh(spark: SparkSession, source_dir: str, ttl: float = 60.0) -> DataFrame:
    """Every panel's rows, from one shared snapshot: (panel, row), with each row as JSON."""
    snapshot = dashboard_snapshot(spark, source_dir, ttl)
    shown = [df.select(F.lit(name).alias("panel"), F.to_json(F.struct("*")).alias("row")) for name, df in snapshot.panels().items()]
    return reduce(DataFrame.unionByName, shown)


def dashboard_snapshot(spark: SparkSession, source_dir: str, ttl: float = 60.0) -> dashboard.DashboardSnapshot:
    """A snapshot that lists and reads the inputs again whenever it is rebuilt, so it follows new deliveries."""

    def build() -> DataFrame:
        _, dim, facts = built(spark, source_dir)
        return dashboard.dashboard_frame(facts, dim)

    return dashboard.DashboardSnapshot(build, ttl=ttl)


def without_place(schema: T.StructType) -> T.StructType:
    """What a delivered file holds: all columns but the row number."""
    return T.StructType([f for f in schema if f.name != "src_row"])


def etl_from_csv(
    spark: SparkSession, zones_csv: str, readings_csv: str, sections: DataFrame, root: str | None = None
) -> DataFrame:
    """Full load from delivered CSV folders without row numbers; the stored facts with their zone's name."""
    # The load reads its inputs several times, so the text is parsed once.
    zones, readings = (
        stored(read_csv(spark, folder, without_place(schema), position="src_row"), name)
        for folder, schema, name in ((zones_csv, schemas.RAW_ZONES, "csv-zones"), (readings_csv, schemas.RAW_READINGS, "csv-readings"))
    )
    inputs = RawInputs(zones=zones, sections=sections, readings=readings)
    warehouse = default_warehouse(spark, root)
    dim, facts = warehouse.snapshot(warehouse.load(inputs))
    named = facts.join(dim.select("zone_id", "zone_name"), "zone_id", "left")
    columns = list(schemas.FACT_COLUMNS)
    columns.insert(columns.index("zone_id") + 1, "zone_name")
    return named.select(*columns)


# -- warehouse jobs -----------------------------------------------------------------
def run_etl(spark: SparkSession, source_dir: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Full load into the warehouse, then the zone report from the stored tables."""
    return _run_etl(spark, read_inputs(spark, source_dir), default_warehouse(spark, root), strict=strict)


def etl_restart(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rerun the load over whatever a stopped run left; rows per table afterwards."""
    return restart_load(spark, read_inputs(spark, source_dir), default_warehouse(spark, root))


def register_report_views(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load, (re)create the three report views, and count their rows."""
    warehouse = default_warehouse(spark, root)
    warehouse.load(read_inputs(spark, source_dir))
    warehouse.register_views()
    return view_row_counts(warehouse)


def row_audit(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Row counts at every stage of the load."""
    inputs = read_inputs(spark, source_dir)
    warehouse = default_warehouse(spark, root)
    result = warehouse.load(inputs)
    dim, facts = warehouse.snapshot(result)
    stages = [
        ("zones_extracted", inputs.zones),
        ("readings_extracted", inputs.readings),
        ("zones_cleaned", _build_dim(inputs.zones)),
        ("facts_built", _build_facts(inputs.readings, inputs.sections, dim)),
        ("zone_report", reports.zone_occupancy(facts, dim)),
        ("hourly_report", reports.hourly_occupancy(facts)),
    ]
    counted = [(name, df.count()) for name, df in stages]
    counted.insert(4, ("zones_loaded", result.dim_rows))
    counted.insert(5, ("facts_loaded", result.fact_rows))
    return spark.createDataFrame(counted, "stage string, rows long")


def zone_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupied spot-hours per zone and day against capacity."""
    _, dim, facts = built(spark, source_dir)
    return reports.zone_utilisation(facts, dim)


def period_comparison(
    spark: SparkSession, source_dir: str, root: str | None = None, last_day: datetime.date | None = None, days: int = 7
) -> DataFrame:
    """Load, then compare each zone's latest week with the week before, reading only those days."""
    warehouse = default_warehouse(spark, root)
    warehouse.load(read_inputs(spark, source_dir))
    last_day = last_day or warehouse.last_day()
    if last_day is None:
        last_day = datetime.date.today()
    facts = warehouse.facts_between(last_day - datetime.timedelta(days=2 * days - 1), last_day)
    return reports.period_comparison(facts, warehouse.dim(), last_day, days)


def occupancy_forecast(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Each zone's hourly occupancy in the last ``days`` days, forecast from the time before, beside what happened."""
    _, dim, facts = built(spark, source_dir)
    return _occupancy_forecast(facts, dim, days)


def repair_readings(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the readings that can be repaired as facts and the others in quarantine; every reading's outcome."""
    inputs = read_inputs(spark, source_dir)
    return default_warehouse(spark, root).store_repaired(_repair_readings(inputs.readings, inputs.sections, _build_dim(inputs.zones)))


def ad_hoc_sql(
    spark: SparkSession,
    source_dir: str,
    query: str | None = None,
    args: dict | None = None,
    root: str | None = None,
) -> DataFrame:
    """Run SQL text with named parameters against the loaded warehouse tables and views.

    The warehouse database is made the current one for the statement, so
    tables and views can be named without a qualifier. Without ``query`` it
    runs an example: zones whose stored occupancy rate is at least ``:min_pct``.
    """
    warehouse = default_warehouse(spark, root)
    warehouse.load(read_inputs(spark, source_dir))
    if query is None:
        query = (
            "SELECT v.zone_name, v.total_events, v.avg_occupancy_pct, count(DISTINCT f.spot_id) AS spots "
            "FROM vw_zone_occupancy v JOIN dim_zones d ON d.zone_name = v.zone_name "
            "JOIN fact_occupancy f ON f.zone_id = d.zone_id "
            "WHERE v.avg_occupancy_pct >= :min_pct "
            "GROUP BY v.zone_name, v.total_events, v.avg_occupancy_pct"
        )
        args = {"min_pct": 0.0} if args is None else args
    return run_sql(spark, warehouse, query, args)


def run_sql(spark: SparkSession, warehouse: Warehouse, query: str, args: dict | None = None) -> DataFrame:
    """``spark.sql`` with named parameters, resolved inside the warehouse database."""
    previous = spark.catalog.currentDatabase()
    warehouse.ensure_database()
    spark.catalog.setCurrentDatabase(warehouse.database)
    try:
        df = spark.sql(query, args=args or {})
        df.schema  # resolve names while the warehouse database is current
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return df


def clustered_fact_write(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the facts laid out by event date and sort order; the stored table read back."""
    warehouse = default_warehouse(spark, root)
    return warehouse.snapshot(warehouse.load(read_inputs(spark, source_dir)))[1]


def export_processed(spark: SparkSession, source_dir: str, out_dir: str | None = None, root: str | None = None) -> DataFrame:
    """Load, then export dimension, facts, zone report and hourly report as CSV; rows per export."""
    warehouse = default_warehouse(spark, root)
    dim, facts = warehouse.snapshot(warehouse.load(read_inputs(spark, source_dir)))
    out_dir = out_dir or f"{shared_root(spark)}/lotwise/exports"
    counts = export_tables(dim, facts, out_dir)
    return spark.createDataFrame(list(counts.items()), "export string, rows long")


def export_tables(dim: DataFrame, facts: DataFrame, out_dir: str) -> dict[str, int]:
    """Write dimension, facts, zone report and hourly report as CSV exports; returns data lines per export."""
    ranges = partitions_for(facts.sparkSession, facts.count(), 5_000_000)
    outputs = {
        "dim_zones_processed": (dim.orderBy("zone_id"), False),
        "fact_occupancy_processed": (facts.repartitionByRange(ranges, "id").sortWithinPartitions("id"), False),
        "zone_occupancy_summary": (reports.zone_occupancy(facts, dim), True),
        "hourly_occupancy_trend": (reports.hourly_occupancy(facts), True),
    }
    return {name: write_csv_export(df, out_dir, name, single_file=single) for name, (df, single) in outputs.items()}


def csv_roundtrip(facts: DataFrame, out_dir: str) -> DataFrame:
    """Write facts as CSV and read them back with the fact schema."""
    write_csv_export(facts, out_dir, "fact_occupancy_processed")
    return read_csv_export(facts.sparkSession, out_dir, "fact_occupancy_processed", schemas.FACT_OCCUPANCY)


def jdbc_load_roundtrip(
    spark: SparkSession,
    source_dir: str,
    url: str | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Append dimension and facts to a relational database, then read the facts back in id ranges.

    Without ``url`` an in-memory embedded Derby database of this process is used.
    """
    from lotwise.sources.jdbc import column_types, jdbc_append, jdbc_read_ranges

    _, dim, facts = built(spark, source_dir)
    name = f"lotwise_{new_version_id().replace('-', '_')}"
    url = url or f"jdbc:derby:memory:{name};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"} if url.startswith("jdbc:derby") else {}
    derby = url.startswith("jdbc:derby")
    # Derby binds NULL text as CLOB, which its VARCHAR columns refuse, and its DOUBLE cannot hold
    # NaN; there, text keeps Derby's default type and floating-point columns travel as text.
    limits = {} if derby else {"zone_name": 100, "parking_area": 100, "vehicle_type": 50, "occupancy_status": 20, "traffic_level": 20}
    nan_columns = ("payment_amount", "weather_temp") if derby else ()
    jdbc_append(dim, url, "dim_zones", props, column_types_ddl=column_types(schemas.DIM_ZONES, limits) or None)
    jdbc_append(
        facts,
        url,
        "fact_occupancy",
        props,
        column_types_ddl=column_types(schemas.FACT_OCCUPANCY, limits) or None,
        as_text=nan_columns,
    )
    bounds = spark.read.format("jdbc").options(url=url, query='SELECT MIN("id") AS lo, MAX("id") AS hi FROM fact_occupancy', **props).load().first()
    lo, hi = int(bounds[0] or 0), int(bounds[1] or 0)
    return jdbc_read_ranges(
        spark, url, "fact_occupancy", schemas.FACT_OCCUPANCY, column="id", lower=lo, upper=hi + 1, partitions=partitions, properties=props
    )

