"""A durable, append-only log of committed micro-batches.

Structured Streaming replays a micro-batch after a failure, so a
``foreachBatch`` sink must make each batch's effect idempotent. Every batch
here writes its output to a folder of its own, then appends one log entry
naming that folder and the running figures the next batch needs (the next
fact id, the event-time front, the number of pairs seen). A replayed
batch finds its entry and does nothing; a batch that died before logging
left only an unreferenced folder, and its replay writes a fresh one. Readers
take the folders named in the log, so they never see partial output.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = (
    "batch_id long, path string, first_id long, rows long, front timestamp_ntz, committed_at string"
)


class BatchLog:
    """Committed batches of one streaming sink, kept as Parquet under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def entries(self) -> DataFrame:
        """All committed entries (one per batch id)."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.folder)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def entry(self, batch_id: int) -> Row | None:
        return self.entries().where(F.col("batch_id") == batch_id).first()

    def last_before(self, batch_id: int) -> Row | None:
        return self.entries().where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()

    def around(self, batch_id: int) -> tuple[Row | None, Row | None]:
        """This batch's entry (if it was committed) and the latest entry before it, in one read."""
        rows = self.entries().where(F.col("batch_id") <= batch_id).orderBy(F.desc("batch_id")).limit(2).collect()
        this = next((r for r in rows if r["batch_id"] == batch_id), None)
        before = next((r for r in rows if r["batch_id"] < batch_id), None)
        return this, before

    def latest(self) -> Row | None:
        return self.entries().orderBy(F.desc("batch_id")).first()

    def paths(self) -> list[str]:
        return [r["path"] for r in self.entries().where(F.col("path").isNotNull()).orderBy("batch_id").collect()]

    def output_folder(self, root: str, batch_id: int) -> str:
        """A new folder for one attempt at one batch."""
        return f"{root.rstrip('/')}/batch={batch_id:012d}-{uuid.uuid4().hex[:12]}"

    def record(
        self,
        batch_id: int,
        path: str | None = None,
        first_id: int | None = None,
        rows: int | None = None,
        front: dt.datetime | None = None,
    ) -> None:
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        row = [(batch_id, path, first_id, rows, front, stamp)]
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)
