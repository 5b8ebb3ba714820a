"""Results that are stored where every executor can read them again."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: So many rows of one or two numbers are sent to all executors; more are shuffled.
SMALL = 2_000_000


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder; a cluster without one is an error, since
    its machines have no other folder in common.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame``, written as a new Parquet table of its own in the shared folder and read again."""
    path = f"{shared_folder(frame.sparkSession)}/{name}-{uuid.uuid4()}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def saved(frame: DataFrame) -> DataFrame:
    """``frame``, computed once and stored; what is built on it starts from there.

    It is a written table and no checkpoint, because Spark then knows its real size. A checkpoint keeps the
    estimate of the plan behind it, and in a loop of joins these estimates multiply without end.
    """
    return written(frame, "step")


def small(rows: DataFrame, array: str | None = None) -> DataFrame:
    """``rows``, marked for broadcasting if they are few; they are counted, so store them before.

    If they have an ``array`` of numbers, each of its numbers counts as a row as well.
    """
    count = rows.count() if array is None else rows.agg(F.sum(F.size(array) + 1)).first()[0] or 0
    return F.broadcast(rows) if count <= SMALL else rows


def unused(frame: DataFrame, name: str) -> str:
    """``name``, or the first longer form of it that no column of ``frame`` has."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
