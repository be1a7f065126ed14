"""Reading corpus tables, and cutting long plans at tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleet_health.session import ensure_checkpoint_dir


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be one file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str, folders: tuple[str, ...] = ()) -> DataFrame:
    """Write a DataFrame once to the shared checkpoint folder and return it read back.

    Later steps then start from files that every executor sees, so a lost executor costs only
    its own tasks, and Spark knows the size of the table when it plans joins on it.  ``folders`` are
    columns whose values get a folder each.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    df.write.partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
