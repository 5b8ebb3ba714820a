"""Where jobs put tables of their own, in a folder that every executor can read."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one uses its SQL warehouse folder.

    On a cluster without one this is an error, since its machines have no other folder in common.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_version_id() -> str:
    """Sortable, unique id of one write."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once, written as a new Parquet folder and read again; what follows starts from there."""
    path = f"{shared_root(df.sparkSession)}/lotwise/steps/{name}-{new_version_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def move(spark: SparkSession, path: str, target: str) -> bool:
    """Move a file or folder within its file system; False if there is nothing at ``path``."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, goal = hadoop.Path(path), hadoop.Path(target)
    files = source.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(source):
        return False
    files.mkdirs(goal.getParent())
    if not files.rename(source, goal):
        raise OSError(f"cannot move {path} to {target}")
    return True
