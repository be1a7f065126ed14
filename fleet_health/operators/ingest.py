"""Ingest bookkeeping: archive listings, layout detection, manifests and sample summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_csv_member(name: Column) -> Column:
    """A CSV data member: ends in ``.csv`` and has no ``__MACOSX/`` anywhere in its path."""
    return name.endswith(".csv") & ~name.contains("__MACOSX/")


def is_step_member(name: Column) -> Column:
    """A step data member: ends in ``.mat`` under a ``data/Matlab/`` folder."""
    return name.endswith(".mat") & (name.contains("/data/Matlab/") | name.startswith("data/Matlab/"))


def select_archive_members(listing: DataFrame, max_assets: int | None = None) -> DataFrame:
    """The data members ingest would read, by name (byte order) per archive, capped at ``max_assets``."""
    name = F.col("member_name")
    data = listing.where(is_csv_member(name) | is_step_member(name)).select(
        "archive_path", "member_name", "member_size"
    ).distinct()
    order = Window.partitionBy("archive_path").orderBy(F.col("member_name").cast("binary"))
    ranked = data.withColumn("member_rank", F.row_number().over(order).cast("int"))
    if max_assets is not None:
        ranked = ranked.where(F.col("member_rank") <= F.lit(int(max_assets)))
    return ranked


def archive_layout(listing: DataFrame) -> DataFrame:
    """Per archive: csv, steps or unsupported (CSV tried first), with qualifying and total members."""
    members = listing.select("archive_path", "member_name").distinct()
    name = F.col("member_name")
    per_archive = members.groupBy("archive_path").agg(
        F.count_if(is_csv_member(name)).alias("_csv"),
        F.count_if(is_step_member(name)).alias("_steps"),
        F.count(F.lit(1)).alias("member_count"),
    )
    layout = F.when(F.col("_csv") > 0, F.lit("csv")).when(F.col("_steps") > 0, F.lit("steps")).otherwise(
        F.lit("unsupported")
    )
    data_members = F.when(F.col("_csv") > 0, F.col("_csv")).when(F.col("_steps") > 0, F.col("_steps")).otherwise(
        F.lit(0)
    )
    return per_archive.select(
        "archive_path", layout.alias("layout"), data_members.cast("long").alias("data_members"), "member_count"
    )


class UnsupportedArchiveError(ValueError):
    """An archive matches no known layout."""


def require_supported(layouts: DataFrame) -> DataFrame:
    """Raise, naming the archives, when any archive has no known layout."""
    bad = [r["archive_path"] for r in layouts.where(F.col("layout") == "unsupported").select("archive_path").take(20)]
    if bad:
        raise UnsupportedArchiveError(f"archives with no known layout: {', '.join(sorted(bad))}")
    return layouts


def ingest_manifest(cycles: DataFrame, incidents: DataFrame, input_paths: dict[str, str] | None = None) -> DataFrame:
    """Per dataset: distinct assets, summed samples, cycle rows and incident rows."""
    per_dataset = cycles.groupBy("dataset_code").agg(
        F.count_distinct("asset_id").alias("asset_count"),
        F.coalesce(F.sum("sample_count"), F.lit(0)).cast("long").alias("sample_count"),
        F.count(F.lit(1)).alias("cycle_count"),
    )
    incident_counts = incidents.groupBy("dataset_code").agg(F.count(F.lit(1)).alias("incident_count"))
    out = per_dataset.join(incident_counts, "dataset_code", "left").withColumn(
        "incident_count", F.coalesce(F.col("incident_count"), F.lit(0)).cast("long")
    )
    if input_paths is not None:
        path = F.lit(None).cast("string")
        for code, p in input_paths.items():
            path = F.when(F.col("dataset_code") == code, F.lit(p)).otherwise(path)
        out = out.withColumn("input_path", path).select(
            "dataset_code", "input_path", "asset_count", "sample_count", "cycle_count", "incident_count"
        )
    return out


def samples_summary(samples: DataFrame) -> DataFrame:
    """Per dataset: sample rows, distinct assets and distinct (asset, cycle) pairs."""
    return samples.groupBy("dataset_code").agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.count_distinct("asset_id").alias("asset_count"),
        F.count_distinct("asset_id", "cycle_id").alias("cycle_count"),
    )


def file_ingest_summary(samples: DataFrame) -> DataFrame:
    """Per source file: rows, distinct non-NULL start times and rows without a start time."""
    return samples.groupBy(F.col("source_member").alias("source_file")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cycle_start_time").alias("cycles"),
        F.count_if(F.col("cycle_start_time").isNull()).alias("null_start_rows"),
    )
