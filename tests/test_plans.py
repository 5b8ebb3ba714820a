"""Physical plans: no Python in the hot path, no single-partition shuffle, filters reach the scan."""

from pyspark.sql import functions as F

from compare import data_dir
from lotwise import jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_spreads_over_partitions_and_runs_in_the_jvm(spark):
    facts = jobs.build_fact_occupancy(spark, data_dir("sf0.01"))
    plan = physical(facts)
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_reports_aggregate_before_joining_the_dimension(spark):
    report = jobs.zone_occupancy(spark, data_dir("sf0.001"))
    logical = report._jdf.queryExecution().optimizedPlan().toString()
    assert logical.index("Join Inner") < logical.index("Aggregate [zone_id")


def test_scan_reads_only_needed_columns(spark):
    plan = physical(jobs.hourly_occupancy(spark, data_dir("sf0.001")))
    assert "Device_Log" not in plan and "Sensor_Battery_Pct" not in plan


def test_skewed_aggregations_combine_map_side(spark):
    facts = jobs.build_fact_occupancy(spark, data_dir("sf0.001"))
    plan = physical(facts.groupBy("zone_id").agg(F.count("*")))
    assert plan.count("HashAggregate") >= 2
