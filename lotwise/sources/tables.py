"""Raw inputs of the warehouse, read from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise import schemas

ZONES_TABLE = "zone_capacity"
SECTIONS_TABLE = "section_map"
READINGS_TABLE = "sensor_readings"


@dataclass(frozen=True)
class RawInputs:
    """The three raw inputs: zone register, section lookup and sensor readings."""

    zones: DataFrame
    sections: DataFrame
    readings: DataFrame


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their types; other columns are ignored.

    A column the input lacks becomes NULL of its type.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` bound to ``schema`` by column name.

    The schema is given to the reader, so nothing is inferred from file
    footers at planning time; Parquet resolves columns by name, ignores the
    file's other columns and reads a missing column as NULL.
    """
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_inputs(spark: SparkSession, source_dir: str) -> RawInputs:
    """Read the three raw inputs from ``source_dir``.

    The scans are lazy; later selections prune columns and push filters into
    the Parquet reader.
    """
    return RawInputs(
        zones=read_table(spark, source_dir, ZONES_TABLE, schemas.RAW_ZONES),
        sections=read_table(spark, source_dir, SECTIONS_TABLE, schemas.SECTION_MAP),
        readings=read_table(spark, source_dir, READINGS_TABLE, schemas.RAW_READINGS),
    )
