"""Ingest and detection jobs over a folder of delivered tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  Jobs whose purpose is to produce a table also write it, under a
fresh folder inside the session's shared checkpoint folder, and return the
table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.operators import cycles as cyc
from fleet_health.operators import detection as det
from fleet_health.operators import ingest as ing
from fleet_health.schemas import CYCLES, INCIDENTS, SAMPLES
from fleet_health.session import work_folder
from fleet_health.sources import steps as stp
from fleet_health.sources import telemetry as tel
from fleet_health.sources.tables import read_table, table_path


def csv_samples(spark: SparkSession, folder: str) -> DataFrame:
    return tel.ingest_csv(read_table(spark, folder, "telemetry_rows"))


def step_samples(spark: SparkSession, folder: str) -> DataFrame:
    return stp.ingest_steps(read_table(spark, folder, "step_records"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write (replacing any earlier or partial output) and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# ---------------------------------------------------------------- ingest


def ingest_csv_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV readings to the typed samples table, written partitioned by dataset."""
    samples = csv_samples(spark, folder)
    return write_table(samples, os.path.join(work_folder(spark, "samples"), "samples"), ["dataset_code"])


def ingest_step_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Nested step records exploded to samples, in the same schema as the CSV layout."""
    samples = step_samples(spark, folder)
    written = write_table(samples, os.path.join(work_folder(spark, "step-samples"), "samples"), ["dataset_code"])
    return written.drop(
        "dataset_name", "voltage_charger_v", "voltage_load_v", "temperature_mosfet_c",
        "temperature_resistor_c", "mission_type_code",
    )


def union_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Both layouts in one samples table (written), summarized per dataset."""
    both = stp.union_samples(csv_samples(spark, folder), step_samples(spark, folder))
    written = write_table(both, os.path.join(work_folder(spark, "union-samples"), "samples"), ["dataset_code"])
    return ing.samples_summary(written)


def cycle_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle numbering of every raw CSV file by first appearance of its start time."""
    return tel.cycle_segments(tel.parse_telemetry(read_table(spark, folder, "telemetry_rows")))


def sample_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, counts of samples breaking each fixed limit."""
    return cyc.sample_flag_counts(csv_samples(spark, folder))


def telemetry_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file parse problems; lines without a usable start time are quarantined to a side table."""
    rows = read_table(spark, folder, "telemetry_rows")
    tel.quarantine_lines(rows).write.mode("overwrite").parquet(
        os.path.join(work_folder(spark, "quarantine"), "telemetry_quarantine")
    )
    return tel.parse_report(rows)


def archive_members_select(spark: SparkSession, folder: str, max_assets: int | None = None) -> DataFrame:
    """The data members of each delivered archive that ingest would read."""
    return ing.select_archive_members(read_table(spark, folder, "archive_members"), max_assets)


def archive_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Layout of each archive; unsupported archives are reported as such, never skipped."""
    return ing.archive_layout(read_table(spark, folder, "archive_members"))


# ---------------------------------------------------------------- cycles


def cycle_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cycle features of the raw CSV readings, written as the cycles table."""
    cycles = cyc.cycle_features(csv_samples(spark, folder))
    return write_table(cycles, os.path.join(work_folder(spark, "cycles"), "cycles"))


def step_cycle_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cycle features of the step layout, one row per non-empty step."""
    cycles = cyc.cycle_features(step_samples(spark, folder))
    return cycles.drop("voltage_mean_v", "temperature_mean_c", "charge_sample_count",
                       "discharge_sample_count", "rest_sample_count")


def charge_integrals(spark: SparkSession, folder: str) -> DataFrame:
    """Per cycle throughput, net charge and discharge capacity of the raw CSV readings."""
    out = cyc.charge_integrals(csv_samples(spark, folder))
    return out.select(
        "asset_id", "cycle_id", "throughput_ah", "net_current_ah",
        out["discharge_capacity_proxy_ah"].alias("discharge_capacity_ah"),
    )


def cycle_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Time bounds of every raw CSV cycle."""
    return cyc.cycle_bounds(csv_samples(spark, folder))


# ---------------------------------------------------------------- detection


def processed_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Processed cycles with exact repeated rows counted once."""
    return read_table(spark, folder, "cycle_stats").dropDuplicates()


def robust_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Expanding median and MAD of each monitored metric over each asset's earlier cycles."""
    return det.robust_baseline(processed_cycles(spark, folder))


def cycle_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Rule flags, incident types and severity bonus of every processed cycle."""
    flagged = det.cycle_flags(processed_cycles(spark, folder))
    return flagged.select(
        "asset_id", "cycle_id", *[r.label for r in det.RULES], "incident_types", "severity_bonus"
    )


def incident_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Incident windows of the processed cycles, written as the incidents table."""
    incidents = det.incident_windows(processed_cycles(spark, folder))
    return write_table(incidents, os.path.join(work_folder(spark, "incidents"), "incidents"))


def raw_incident_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Full detection from raw readings: samples, cycles with bounds, flagged windows."""
    cycles = cyc.cycle_features(csv_samples(spark, folder), with_bounds=True)
    windows = det.incident_windows_with_bounds(cycles)
    return windows.select(
        "asset_id", "cycle_id", "window_id", "window_start_time", "window_end_time", "incident_types", "severity_score"
    )


def ingest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset counts of the processed tables."""
    cycles = read_table(spark, folder, "cycle_stats").dropDuplicates()
    incidents = read_table(spark, folder, "incident_log").dropDuplicates()
    return ing.ingest_manifest(cycles, incidents)


def preprocess(
    spark: SparkSession,
    telemetry: DataFrame,
    steps: DataFrame,
    output_dir: str,
    input_paths: dict[str, str],
) -> DataFrame:
    """The whole ingest run: samples, cycles, incidents and (last) the manifest, all replaced on rerun."""
    samples = stp.union_samples(tel.ingest_csv(telemetry), stp.ingest_steps(steps))
    samples = write_table(samples.select(*SAMPLES.fieldNames()), os.path.join(output_dir, "samples"), ["dataset_code"])
    cycles = cyc.cycle_features(samples, with_bounds=True)
    cycles = cycles.checkpoint()
    incidents = det.incident_windows_with_bounds(cycles, det.RULES)
    incidents = write_table(incidents.select(*INCIDENTS.fieldNames()), os.path.join(output_dir, "incidents"))
    cycle_table = write_table(cycles.select(*CYCLES.fieldNames()), os.path.join(output_dir, "cycles"))
    manifest = ing.ingest_manifest(cycle_table, incidents, input_paths)
    return write_table(manifest, os.path.join(output_dir, "manifest"))


def preprocess_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest both raw layouts of a folder and return the written manifest."""
    out = os.path.join(work_folder(spark, "preprocess"), "processed")
    return preprocess(
        spark,
        read_table(spark, folder, "telemetry_rows"),
        read_table(spark, folder, "step_records"),
        out,
        {
            tel.DEFAULT_CSV_DATASET: table_path(folder, "telemetry_rows"),
            stp.DEFAULT_STEP_DATASET: table_path(folder, "step_records"),
        },
    )


def stream_sample_summary(samples: DataFrame) -> DataFrame:
    return ing.file_ingest_summary(samples)

