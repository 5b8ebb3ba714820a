"""The command-line runner."""

from compare import data_dir
from lotwise.__main__ import available_jobs, main


def test_every_job_is_offered_and_one_writes_its_result(spark, scratch):
    offered = available_jobs()
    assert {"zone_occupancy", "run_etl", "spot_turnover", "payment_by_hour", "quality_report"} <= set(offered)
    main(["hourly_occupancy", data_dir("sf0.001"), "--out", f"{scratch}/hourly"])
    assert spark.read.parquet(f"{scratch}/hourly").count() == 24


def test_every_job_says_what_it_does():
    undocumented = [name for name, fn in available_jobs().items() if not (fn.__doc__ or "").strip()]
    assert undocumented == []
