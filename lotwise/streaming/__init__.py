"""Structured Streaming variants of the load and the monitors."""

from lotwise.streaming.occupancy import (
    deduplicated_so_far,
    hourly_windows_so_far,
    late_readings_so_far,
    quality_now,
    read_ingested_facts,
    reading_stream,
    start_dedup,
    start_fact_ingest,
    start_hourly_windows,
    start_late_readings,
    start_quality_monitor,
    start_zone_occupancy,
    zone_occupancy_now,
)
from lotwise.streaming.progress import BatchLog

__all__ = [
    "BatchLog",
    "deduplicated_so_far",
    "hourly_windows_so_far",
    "late_readings_so_far",
    "quality_now",
    "read_ingested_facts",
    "reading_stream",
    "start_dedup",
    "start_fact_ingest",
    "start_hourly_windows",
    "start_late_readings",
    "start_quality_monitor",
    "start_zone_occupancy",
    "zone_occupancy_now",
]
