"""Readers for the delivered Parquet tables, always with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleet_health.schemas import TABLE_SCHEMAS


class MissingInputError(RuntimeError):
    """A required input table is absent or holds no rows."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema (never inferred)."""
    declared = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(declared).parquet(table_path(folder, name))


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Fail when a table has no rows; costs one single-row probe, not a count."""
    if df.isEmpty():
        raise MissingInputError(f"input table {name} is empty")
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the file system that Spark reads it from."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def read_required(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table that must exist and be non-empty."""
    path = table_path(folder, name)
    if not path_exists(spark, path):
        raise MissingInputError(f"input table {name} is missing at {path}")
    return require_rows(read_table(spark, folder, name), name)


def read_processed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Processed cycles and incidents, both required, exact repeated rows dropped."""
    cycles = read_required(spark, folder, "cycle_stats").dropDuplicates()
    incidents = read_required(spark, folder, "incident_log").dropDuplicates()
    return cycles, incidents


def processed_input_report(cycles: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per table: rows read, distinct rows, and rows whose key occurs more than once."""

    def summarize(df: DataFrame, name: str, keys: list[str]) -> DataFrame:
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("m"))
        per_key = per_row.groupBy(*keys).agg(F.sum("m").alias("n"), F.count(F.lit(1)).alias("d"))
        return per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("repeated_key_rows"),
        )

    return summarize(cycles, "cycle_stats", ["asset_id", "cycle_id"]).unionByName(
        summarize(incidents, "incident_log", ["window_id"])
    )
