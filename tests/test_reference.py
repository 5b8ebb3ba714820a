"""Every job against its reference SQL, on the smallest scale and on the dirty tables."""

import pytest

from compare import assert_same, data_dir
from lotwise import jobs
from lotwise.plans.quality import QualityError
from lotwise.plans.reference_sql import available, reference_sql

ORDERED = {
    "zone_occupancy", "hourly_occupancy", "peak_comparison", "run_etl", "zone_rate", "vehicle_counts",
    "traffic_counts", "hourly_rate", "peak_rate", "capacity_vs_demand", "event_detail", "raw_preview",
}
WRITES = {"run_etl", "etl_restart", "register_report_views", "export_processed", "row_audit", "clustered_fact_write", "period_comparison"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference(spark, scratch, scale, name):
    source = data_dir(scale)
    job = getattr(jobs, name)
    if name in WRITES and scale == "odd":
        # The dirty tables hold a zone without a name, which the load must refuse.
        with pytest.raises(QualityError, match="not null dim_zones.zone_name"):
            job(spark, source, root=f"{scratch}/warehouse")
        return
    if name in WRITES:
        df = job(spark, source, root=f"{scratch}/warehouse")
    else:
        df = job(spark, source)
    assert_same(df, reference_sql(name), source, ordered=name in ORDERED)
