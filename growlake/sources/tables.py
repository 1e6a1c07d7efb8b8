"""Readers for the typed tables and registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TYPED_TABLES = (
    "equipment_readings", "sensor_readings", "crop_readings",
    "irrigation_readings", "lighting_readings", "work_orders",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table `<base>/<name>.parquet`."""
    return spark.read.parquet(table_path(base, name))


def read_increment(spark: SparkSession, path: str, column: str, since: str, until: str) -> DataFrame:
    """Rows of a Parquet table ingested in [since, until) by `column`.

    The range is a plain predicate on the arrival column, so it reaches the
    Parquet scan as a pushed filter (and prunes partitions when the table is
    partitioned by it). Re-reading an old range is a replay.
    """
    from pyspark.sql import functions as F
    df = spark.read.parquet(path)
    return df.filter((F.col(column) >= F.lit(since).cast("timestamp")) & (F.col(column) < F.lit(until).cast("timestamp")))
