"""Raw per-asset CSV readings to the typed samples table.

The delivered rows carry every field as text plus the member path they came
from.  Parsing is a projection; numbering cycles and sample clocks needs the
per-file order of experiment time, which is computed without ever putting one
file into one task:

* cycles come from a partial aggregate per (file, start time), so a file with
  a third of all rows still only sends one row per cycle through the shuffle;
* the per-file sample position is a row number inside (file, time bucket)
  plus the count of rows in the file's earlier buckets.  Buckets are fixed
  spans of experiment time, so their order is the time order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health.functions.columns import file_stem, parent_name, parse_number, strip
from fleet_health.schemas import RAW_NUMBER_FIELDS, SAMPLES

CSV_START_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Start times in the usual form, of the years 1000 to 2899, are read by a cast, many times faster than by a format.
USUAL_START = r"^(1[0-9]|2[0-8])[0-9]{2}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
CSV_CYCLE_KIND = "start_time_cycle"
DEFAULT_CSV_DATASET = "alt_fleet"

# Mode code to step type, and mission code to mission label.
MODE_LABELS = {-1: "discharge", 0: "rest", 1: "charge"}
MISSION_LABELS = {0: "reference mission", 1: "regular mission"}

# Experiment-time span of one ordering bucket, in seconds.
DEFAULT_BUCKET_SECONDS = 86400.0
_NULL_BUCKET = (1 << 62)


LONGEST_S = 3.2e10


def parse_start_time(text: Column, fmt: str = CSV_START_FORMAT) -> Column:
    """Parse a wall-clock start time in whole seconds; failures give NULL.  Result is TIMESTAMP_NTZ.

    The text is read as UTC, which has no clock changes, so the session's time zone never shifts it.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{fmt} Z"))
    parsed = seconds_after(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.unix_seconds(instant))
    if fmt != CSV_START_FORMAT:
        return parsed
    return F.when(text.rlike(USUAL_START), text.try_cast("timestamp_ntz")).otherwise(parsed)


def seconds_after(start: Column, seconds: Column) -> Column:
    """``start`` plus a fractional number of seconds (microsecond precision); NULL beyond a thousand years."""
    interval = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.when(F.abs(seconds) < LONGEST_S, seconds).cast("decimal(18,6)"))
    return start + interval


def mode_label(mode_code: Column) -> Column:
    expr = F.lit("unknown")
    for code, label in MODE_LABELS.items():
        expr = F.when(mode_code == code, F.lit(label)).otherwise(expr)
    return expr


def parse_telemetry(rows: DataFrame) -> DataFrame:
    """Typed fields of each raw line; one output row per input row."""
    cols = [F.col("source_file"), parse_start_time(F.col("start_time")).alias("cycle_start_time")]
    for raw, name in RAW_NUMBER_FIELDS:
        cols.append(parse_number(F.col(raw)).alias(name))
    parsed = rows.select(*cols)
    return parsed.withColumn("mode_code", F.coalesce(F.col("mode_code"), F.lit(0.0)))


def cycle_segments(parsed: DataFrame) -> DataFrame:
    """Per file and distinct start time: first experiment time, row count and cycle number.

    Non-NULL start times are numbered from 1 by ascending first time (NULL first
    times last), then start time; a NULL start time is cycle 0.
    """
    segments = parsed.groupBy("source_file", "cycle_start_time").agg(
        F.min("experiment_time_s").alias("first_time"), F.count(F.lit(1)).alias("rows")
    )
    # NULL start times form their own partition of the window and are all numbered 0.
    order = Window.partitionBy("source_file", F.col("cycle_start_time").isNull()).orderBy(
        F.col("first_time").asc_nulls_last(), F.col("cycle_start_time").asc()
    )
    number = F.when(F.col("cycle_start_time").isNull(), F.lit(0)).otherwise(F.row_number().over(order))
    return segments.select(
        "source_file", "cycle_start_time", number.cast("long").alias("cycle_id"), "first_time", "rows"
    )


def _tie_break(parsed: DataFrame) -> list[Column]:
    content = [c for c in parsed.columns if c not in ("source_file", "experiment_time_s")]
    return [F.xxhash64(*[F.col(c) for c in content])] + [F.col(c).asc_nulls_last() for c in content]


def number_samples(parsed: DataFrame, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``sample_index``: 1..n per file in experiment-time order (NULL times last)."""
    bucket = F.when(
        F.col("experiment_time_s").isNull(), F.lit(_NULL_BUCKET)
    ).otherwise(F.floor(F.col("experiment_time_s") / F.lit(float(bucket_seconds))).cast("long"))
    with_bucket = parsed.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy("source_file", "_bucket").orderBy(
        F.col("experiment_time_s").asc_nulls_last(), *_tie_break(parsed)
    )
    ranked = with_bucket.withColumn("_pos", F.row_number().over(in_bucket))
    # Bucket sizes need only two columns of the input and combine before the shuffle.
    sizes = parsed.select("source_file", bucket.alias("_bucket")).groupBy("source_file", "_bucket").agg(
        F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("source_file").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (
        ranked.join(offsets, ["source_file", "_bucket"], "inner")
        .withColumn("sample_index", (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_bucket", "_pos", "_offset")
    )


def ingest_csv(
    rows: DataFrame,
    dataset_code: str = DEFAULT_CSV_DATASET,
    dataset_name: str | None = None,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
    by_cycle: bool = False,
) -> DataFrame:
    """Raw CSV lines to samples in the 25-column schema; repeated lines stay.

    With ``by_cycle`` all samples of a cycle are in one partition, as work on whole cycles needs them.  They are
    shuffled before labels, names and times are worked out, so that these do not travel.
    """
    parsed = parse_telemetry(rows)
    # Names taken from the path are worked out once per cycle, not once per line.
    segments = cycle_segments(parsed).select(
        "source_file", "cycle_start_time", "cycle_id", "first_time",
        file_stem(F.col("source_file")).alias("asset_id"), parent_name(F.col("source_file")).alias("asset_group"),
    )
    indexed = number_samples(parsed, bucket_seconds)
    numbered = indexed.join(
        segments,
        (indexed["source_file"] == segments["source_file"])
        & indexed["cycle_start_time"].eqNullSafe(segments["cycle_start_time"]),
        "inner",
    ).select(indexed["*"], *[segments[c] for c in ("cycle_id", "first_time", "asset_id", "asset_group")])
    if by_cycle:
        numbered = numbered.repartition("asset_id", "asset_group", "cycle_id")
    mission = F.col("mission_type_code")
    mission_label = F.when(mission == 0, F.lit(MISSION_LABELS[0])).when(mission == 1, F.lit(MISSION_LABELS[1]))
    sample_time = F.col("experiment_time_s") - F.col("first_time")
    out = numbered.select(
        F.lit(dataset_code).alias("dataset_code"),
        F.lit(dataset_name or dataset_code).alias("dataset_name"),
        F.col("asset_id"),
        F.col("asset_group"),
        F.col("source_file").alias("source_member"),
        F.lit(CSV_CYCLE_KIND).alias("cycle_kind"),
        F.col("cycle_id"),
        F.col("cycle_start_time"),
        F.col("cycle_id").alias("step_id"),
        F.coalesce(mission_label, F.lit("unknown mission")).alias("step_comment"),
        mode_label(F.col("mode_code")).alias("step_type"),
        F.col("mode_code").try_cast("int").alias("mode_code"),
        F.col("sample_index"),
        sample_time.alias("sample_time_s"),
        F.col("experiment_time_s"),
        seconds_after(F.col("cycle_start_time"), sample_time).alias("sample_timestamp"),
        F.coalesce(F.col("voltage_load_v"), F.col("voltage_charger_v")).alias("voltage_v"),
        F.col("current_a"),
        F.col("temperature_c"),
        F.col("voltage_charger_v"),
        F.col("voltage_load_v"),
        F.col("temperature_mosfet_c"),
        F.col("temperature_resistor_c"),
        mission.try_cast("int").alias("mission_type_code"),
        mission_label.alias("mission_label"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SAMPLES.fields])


def parse_report(rows: DataFrame) -> DataFrame:
    """Per file: lines, repeated lines, unparseable start times, bad number fields, missing modes."""
    bad_numbers = F.lit(0)
    for raw, _ in RAW_NUMBER_FIELDS:
        bad = F.col(raw).isNotNull() & parse_number(F.col(raw)).isNull()
        bad_numbers = bad_numbers + bad.cast("int")
    per_line = rows.groupBy(*rows.columns).agg(
        F.count(F.lit(1)).alias("n"),
    )
    start = parse_start_time(F.col("start_time"))
    mode_missing = F.col("mode").isNull() | (strip(F.col("mode")) == "")
    return per_line.groupBy("source_file").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum(F.when(start.isNull(), F.col("n")).otherwise(0)).cast("long").alias("bad_start"),
        F.sum(bad_numbers * F.col("n")).cast("long").alias("bad_numbers"),
        F.sum(F.when(mode_missing, F.col("n")).otherwise(0)).cast("long").alias("missing_mode"),
    )


def quarantine_lines(rows: DataFrame) -> DataFrame:
    """Lines whose start time is missing or unparseable, kept aside for review."""
    return rows.where(parse_start_time(F.col("start_time")).isNull())
