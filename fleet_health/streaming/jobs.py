"""Structured Streaming versions of the incremental jobs.

All three read Parquet files as they arrive, keep their progress in a
checkpoint folder inside the session's shared checkpoint folder, and make
every write idempotent per micro-batch, so a restart after a stop neither
loses nor double counts input:

* ``alert_coverage_stream`` keeps per-asset counts in Spark's own streaming
  state and writes the whole result table on every batch.
* ``sample_ingest_stream`` and ``cycle_incident_stream`` land raw lines per
  batch.  Once the available input has landed, they recompute the samples, or
  the cycles and incidents, of the asset buckets with new lines from these
  buckets' landed lines and overwrite just those bucket partitions (an upsert
  by asset bucket).  Late lines therefore still count, an incident that they
  clear disappears, other buckets are neither read nor touched, and a bucket is
  rewritten once however many batches brought its lines.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from fleet_health.functions.columns import file_stem
from fleet_health.operators import cycles as cyc
from fleet_health.operators import detection as det
from fleet_health.schemas import SAMPLES, TELEMETRY_ROWS, TIMELINE
from fleet_health.session import work_folder
from fleet_health.sources import telemetry as tel
from fleet_health.sources.buckets import ASSET_BUCKETS, asset_bucket, read_buckets, replace_buckets, sample_block
from fleet_health.sources.tables import path_exists, table_path


def _stream(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    """The Parquet files of ``path``, one file or a folder of part files, as they arrive."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- alert coverage


def alert_coverage_stream(
    spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = 16
) -> DataFrame:
    """Per-asset predicted, observed and joint alert counts, kept current as scored cycles arrive."""
    rows = _stream(spark, source, TIMELINE, files_per_batch)
    counts = rows.groupBy("asset_id").agg(
        F.count_if(F.col("predicted_alert")).alias("predicted"),
        F.count_if(F.col("actual_alert")).alias("observed"),
        F.count_if(F.col("predicted_alert") & F.col("actual_alert")).alias("both"),
        F.max("cycle_id").alias("last_cycle"),
    )
    table = os.path.join(out_dir, "alert_coverage")

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), os.path.join(out_dir, "_checkpoint"))
    return spark.read.parquet(table).select("asset_id", "predicted", "observed", "both", "last_cycle")


# ---------------------------------------------------------------- sample ingest


_LANDED = StructType(
    [*TELEMETRY_ROWS.fields, StructField("batch_id", LongType()), StructField("asset_bucket", IntegerType())]
)


def _land(lines: DataFrame, out_dir: str, buckets: int) -> None:
    """Keep the raw lines of every micro-batch, by asset bucket, until no more input is available."""

    def land(batch: DataFrame, batch_id: int) -> None:
        of_line = asset_bucket(file_stem(F.col("source_file")), buckets)
        batch.withColumn("asset_bucket", of_line).repartition("asset_bucket").write.mode("overwrite").partitionBy(
            "asset_bucket"
        ).parquet(os.path.join(out_dir, "_landing", f"batch_id={batch_id}"))

    _run(lines.writeStream.foreachBatch(land), os.path.join(out_dir, "_checkpoint"))


def _refresh(spark: SparkSession, out_dir: str, upsert: Callable[[list[int], DataFrame], None]) -> None:
    """Call ``upsert`` with the buckets that have new lines and all lines landed in them so far.

    The last batch that reached the tables is written down afterwards, so a run that stops in between is made
    good by the next one.
    """
    landing, marker = os.path.join(out_dir, "_landing"), os.path.join(out_dir, "_refreshed")
    if not path_exists(spark, landing):
        return
    landed = spark.read.schema(_LANDED).parquet(landing)
    done = None
    if path_exists(spark, marker):
        done = spark.read.schema("batch_id bigint").parquet(marker).agg(F.max("batch_id")).first()[0]
    # At most one row per bucket.
    new = landed.where(F.col("batch_id") > F.lit(-1 if done is None else done)).groupBy("asset_bucket").agg(F.max("batch_id")).collect()
    if new or done is None:  # without any line yet, the tables are made empty
        touched = [r[0] for r in new]
        upsert(touched, landed.where(F.col("asset_bucket").isin(touched)).select(*TELEMETRY_ROWS.fieldNames()))
        spark.createDataFrame([(max((r[1] for r in new), default=-1),)], "batch_id bigint").write.mode("overwrite").parquet(marker)


def sample_ingest_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    files_per_batch: int | None = 16,
    buckets: int = ASSET_BUCKETS,
) -> DataFrame:
    """Keep the samples table current as lines arrive; per file: rows, distinct start times, rows without one.

    A late line can renumber the cycles and samples of its file, so buckets with new lines are rewritten.
    """
    samples_table = os.path.join(out_dir, "samples")

    def upsert(touched: list[int], history: DataFrame) -> None:
        samples = tel.ingest_csv(history).withColumn("asset_bucket", asset_bucket(F.col("asset_id"), buckets))
        replace_buckets(samples, touched, samples_table, sample_block())

    _land(_stream(spark, source, TELEMETRY_ROWS, files_per_batch), out_dir, buckets)
    _refresh(spark, out_dir, upsert)
    per_start = read_buckets(spark, samples_table, SAMPLES).groupBy(
        F.col("source_member").alias("source_file"), "cycle_start_time"
    ).agg(F.count(F.lit(1)).alias("rows"))
    return per_start.groupBy("source_file").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.col("cycle_start_time")).cast("long").alias("cycles"),
        F.coalesce(F.sum(F.when(F.col("cycle_start_time").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias(
            "null_start_rows"
        ),
    )


# ---------------------------------------------------------------- incidents


def cycle_incident_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    files_per_batch: int | None = 16,
    buckets: int = ASSET_BUCKETS,
) -> DataFrame:
    """Cycle features and incident windows kept current as telemetry arrives (upsert by asset bucket).

    Both tables are partitioned by a fixed number of asset hash buckets, so the
    folder count does not grow with the fleet.  Micro-batches land their lines;
    then every asset of the buckets they touched is recomputed from all landed
    lines, and just those buckets are replaced (dynamic partition overwrite, one
    file each).
    """
    incidents_table = os.path.join(out_dir, "incidents")
    cycles_table = os.path.join(out_dir, "cycles")

    def upsert(touched: list[int], history: DataFrame) -> None:
        cycles = cyc.cycle_features(tel.ingest_csv(history, by_cycle=True), with_bounds=True)
        cycles = cycles.withColumn("asset_bucket", asset_bucket(F.col("asset_id"), buckets)).checkpoint()
        windows = det.incident_windows_with_bounds(cycles.drop("asset_bucket"))
        replace_buckets(cycles, touched, cycles_table)
        replace_buckets(
            windows.select(
                "asset_id", "cycle_id", "window_id", "incident_types", "severity_score",
                asset_bucket(F.col("asset_id"), buckets).alias("asset_bucket"),
            ),
            touched,
            incidents_table,
        )

    _land(_stream(spark, source, TELEMETRY_ROWS, files_per_batch), out_dir, buckets)
    _refresh(spark, out_dir, upsert)
    schema = "asset_id string, cycle_id bigint, window_id string, incident_types string, severity_score double"
    if not path_exists(spark, incidents_table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(incidents_table).where("asset_id is not null").select(
        "asset_id", "cycle_id", "window_id", "incident_types", "severity_score"
    )


# ---------------------------------------------------------------- folder jobs


def stream_alert_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Alert coverage of the saved timeline, computed by a restartable stream."""
    return alert_coverage_stream(
        spark, table_path(folder, "fleet_timeline"), work_folder(spark, "stream-alert-coverage")
    )


def stream_sample_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file ingest counts of the telemetry, computed by a restartable stream."""
    return sample_ingest_stream(
        spark, table_path(folder, "telemetry_rows"), work_folder(spark, "stream-sample-ingest")
    )


def stream_cycle_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incident windows of the telemetry, kept current by a restartable stream."""
    return cycle_incident_stream(
        spark, table_path(folder, "telemetry_rows"), work_folder(spark, "stream-cycle-incidents")
    )
