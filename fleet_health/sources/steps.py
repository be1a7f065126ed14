"""Nested step records (one struct per step, five parallel reading arrays) to samples.

Each step becomes one cycle.  The five arrays are first cut to their common
length, then zipped and exploded, so a step never produces padded rows.  The
work is a per-row projection plus one explode: no shuffle beyond the
de-duplication of repeated step records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_health.functions.columns import file_stem
from fleet_health.schemas import SAMPLES
from fleet_health.sources.telemetry import parse_start_time, seconds_after

STEP_DATE_FORMAT = "dd-MMM-yyyy HH:mm:ss"
STEP_CYCLE_KIND = "step"
STEP_ASSET_GROUP = "random_walk"
DEFAULT_STEP_DATASET = "walk_fleet"

# First letter of the step type to (mode code, step type).
STEP_TYPES = {"D": (-1, "discharge"), "R": (0, "rest"), "C": (1, "charge")}

READING_ARRAYS = ["relativeTime", "time", "voltage", "current", "temperature"]


def parse_step_date(text: Column) -> Column:
    """``06-Jan-2014 13:36:43`` (English month, any case) to TIMESTAMP_NTZ; failures give NULL."""
    pattern = r"^(\d{1,2})-([A-Za-z]{3})-(.*)$"
    month = F.initcap(F.lower(F.regexp_extract(text, pattern, 2)))
    normalized = F.concat_ws("-", F.regexp_extract(text, pattern, 1), month, F.regexp_extract(text, pattern, 3))
    return parse_start_time(normalized, STEP_DATE_FORMAT)


def ingest_steps(
    steps: DataFrame,
    dataset_code: str = DEFAULT_STEP_DATASET,
    dataset_name: str | None = None,
) -> DataFrame:
    """Step records to samples in the 25-column schema (exact repeated records count once)."""
    records = steps.dropDuplicates()
    shortest = F.least(*[F.coalesce(F.size(F.col(a)), F.lit(0)) for a in READING_ARRAYS])
    first = F.upper(F.substring(F.ltrim(F.coalesce(F.col("type"), F.lit(""))), 1, 1))
    mode = F.lit(0)
    kind = F.lit("unknown")
    for letter, (code, label) in STEP_TYPES.items():
        mode = F.when(first == letter, F.lit(code)).otherwise(mode)
        kind = F.when(first == letter, F.lit(label)).otherwise(kind)
    comment = F.when(
        F.col("comment").isNull() | (F.trim(F.col("comment")) == ""), F.lit("unknown step")
    ).otherwise(F.col("comment"))
    zipped = F.arrays_zip(*[F.slice(F.col(a), 1, shortest).alias(a) for a in READING_ARRAYS])
    exploded = records.select(
        F.col("source_member"),
        (F.col("step_index") + 1).cast("long").alias("cycle_id"),
        parse_step_date(F.col("date")).alias("cycle_start_time"),
        comment.alias("step_comment"),
        kind.alias("step_type"),
        mode.cast("int").alias("mode_code"),
        F.posexplode(zipped).alias("pos", "reading"),
    )
    sample_time = F.col("reading.relativeTime")
    null_d = F.lit(None).cast("double")
    out = exploded.select(
        F.lit(dataset_code).alias("dataset_code"),
        F.lit(dataset_name or dataset_code).alias("dataset_name"),
        file_stem(F.col("source_member")).alias("asset_id"),
        F.lit(STEP_ASSET_GROUP).alias("asset_group"),
        F.col("source_member"),
        F.lit(STEP_CYCLE_KIND).alias("cycle_kind"),
        F.col("cycle_id"),
        F.col("cycle_start_time"),
        F.col("cycle_id").alias("step_id"),
        F.col("step_comment"),
        F.col("step_type"),
        F.col("mode_code"),
        (F.col("pos") + 1).cast("long").alias("sample_index"),
        sample_time.alias("sample_time_s"),
        F.col("reading.time").alias("experiment_time_s"),
        seconds_after(F.col("cycle_start_time"), sample_time).alias("sample_timestamp"),
        F.col("reading.voltage").alias("voltage_v"),
        F.col("reading.current").alias("current_a"),
        F.col("reading.temperature").alias("temperature_c"),
        null_d.alias("voltage_charger_v"),
        null_d.alias("voltage_load_v"),
        null_d.alias("temperature_mosfet_c"),
        null_d.alias("temperature_resistor_c"),
        F.lit(None).cast("int").alias("mission_type_code"),
        F.col("step_comment").alias("mission_label"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SAMPLES.fields])


def empty_samples(spark) -> DataFrame:
    """A samples table with no rows and all 25 columns."""
    return spark.createDataFrame([], SAMPLES)


def union_samples(*layouts: DataFrame) -> DataFrame:
    """Append sample tables of any layout by column name, duplicates kept."""
    frames = [f.select(*[F.col(c.name).cast(c.dataType) if c.name in f.columns
                         else F.lit(None).cast(c.dataType).alias(c.name) for c in SAMPLES.fields])
              for f in layouts]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
