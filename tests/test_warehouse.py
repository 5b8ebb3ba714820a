"""Stage, verify, publish: reruns, failed constraints, restarts, views, layout and exports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir, norm
from lotwise import jobs
from lotwise.plans.reference_sql import reference_sql


def rows(df, order):
    return [tuple(norm(v) for v in r) for r in df.orderBy(order).collect()]


def scanned(df):
    """Rows that the scan of ``df`` gives to the rest of the plan, and the rows of the result."""
    found = len(df.collect())
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value(), found


def test_stored_facts_of_a_day_are_exactly_that_days(spark, scratch):
    source = data_dir("sf0.01")
    stored = jobs.clustered_fact_write(spark, source, root=f"{scratch}/wh")
    day = stored.where(F.to_date("event_timestamp") == F.lit("2026-04-01").cast("date"))
    partitioned = spark.table("lotwise.fact_occupancy").where(F.col("event_date") == F.lit("2026-04-01").cast("date"))
    assert partitioned.count() == day.count() > 0


def test_ad_hoc_sql_takes_parameters(spark, scratch):
    source = data_dir("sf0.001")
    df = jobs.ad_hoc_sql(
        spark, source,
        query="SELECT count(*) AS n FROM fact_occupancy WHERE occupancy_status = :status",
        args={"status": "Occupied"}, root=f"{scratch}/wh",
    )
    facts = jobs.build_fact_occupancy(spark, source)
    assert df.first().n == facts.where(F.col("occupancy_status") == "Occupied").count()
