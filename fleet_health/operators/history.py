"""What happened to each battery over time: heat load, weekly incidents, and maintenance after incidents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health.functions.columns import file_stem
from fleet_health.operators.overlaps import touching_assets
from fleet_health.sources.telemetry import parse_telemetry

KNOWN_TEMPERATURE_C = (-20.0, 120.0)
BAND_WIDTH_C = 10
INCIDENT_TYPES = ("low_voltage", "high_voltage", "high_temperature", "high_current")


def temperature_exposure(rows: DataFrame) -> DataFrame:
    """Seconds and cycles that each file's battery spent in each temperature band.

    A reading holds until the cycle's next later one.  Readings at the same time count once, with the
    hottest known temperature; temperatures outside the sensor's range are unknown (``band_c`` is null).
    Lines without a start time belong to no cycle and are left out, as are lines without a time.
    """
    cycle = ["source_file", "cycle_start_time"]
    readings = parse_telemetry(rows).where("cycle_start_time is not null and experiment_time_s is not null")
    known = F.when(F.col("temperature_c").between(*KNOWN_TEMPERATURE_C), F.col("temperature_c"))
    moments = readings.groupBy(*cycle, "experiment_time_s").agg(F.max(known).alias("temperature_c"))
    following = F.lead("experiment_time_s").over(Window.partitionBy(*cycle).orderBy("experiment_time_s"))
    held = moments.select(
        *cycle,
        (F.floor(F.col("temperature_c") / BAND_WIDTH_C) * BAND_WIDTH_C).cast("int").alias("band_c"),
        F.coalesce(following - F.col("experiment_time_s"), F.lit(0.0)).alias("seconds"),
    )
    per_cycle = held.groupBy(*cycle, "band_c").agg(F.sum("seconds").alias("seconds"))
    per_band = per_cycle.groupBy("source_file", "band_c").agg(
        F.sum("seconds").alias("seconds"), F.count(F.lit(1)).alias("cycles")
    )
    return per_band.select("source_file", "band_c", file_stem(F.col("source_file")).alias("asset_id"), "seconds", "cycles")


def incident_trend(cycles: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per asset and week (its Monday): cycles run, incidents, and incidents of each type.

    Weeks without incidents stay, so rates before and after a change can be compared.  Rows without a
    start time are counted under a null week.
    """
    week = F.trunc("cycle_start_time", "week").alias("week_start")
    names = F.transform(F.split(F.lower("incident_types"), ","), lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    no_incident = [F.lit(0).alias(c) for c in ("incidents", *INCIDENT_TYPES)]
    has_type = [F.coalesce(F.array_contains(names, t), F.lit(False)).cast("int").alias(t) for t in INCIDENT_TYPES]
    run = cycles.select("asset_id", "cycle_id", "cycle_start_time").distinct()
    logged = incidents.select("window_id", "asset_id", "cycle_start_time", "incident_types").distinct()
    both = run.select("asset_id", week, F.lit(1).alias("cycles"), *no_incident).unionByName(
        logged.select("asset_id", week, F.lit(0).alias("cycles"), F.lit(1).alias("incidents"), *has_type)
    )
    counts = ("cycles", "incidents", *INCIDENT_TYPES)
    return both.groupBy("asset_id", "week_start").agg(*[F.sum(c).alias(c) for c in counts])


def _hours_between(start: Column, end: Column) -> Column:
    """Hours between two wall-clock times, whatever the session's time zone."""
    return (end - start).cast("interval second").cast("decimal(18,6)").cast("double") / 3600.0


def incident_followup(incidents: DataFrame, notes: DataFrame) -> DataFrame:
    """For every incident, the first maintenance note written on its asset at or after its end.

    An asset's history is searched day by day: only the first note of each day is compared with other
    days, so an asset with very many incidents and notes is spread over tasks.  Incidents without a later
    note, or without an end time, stay with nulls.
    """
    logged = incidents.select("window_id", "asset_id", F.col("window_end_time").alias("at")).distinct()
    written = notes.select(
        F.lit(None).cast("string").alias("window_id"), "asset_id", F.col("written_at").alias("at"),
        F.struct("written_at", "note_id").alias("note"),
    )
    events = logged.withColumn("note", F.lit(None).cast(written.schema["note"].dataType)).unionByName(written)
    events = events.withColumn("day", F.to_date("at"))
    # Latest first, so that a running minimum over the rows so far is the next note in time.
    same_day = Window.partitionBy("asset_id", "day").orderBy(F.col("at").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    later_days = Window.partitionBy("asset_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = events.where("day is not null").groupBy("asset_id", "day").agg(F.min("note").alias("first_note"))
    days = days.select("asset_id", "day", F.min("first_note").over(later_days).alias("later_note"))
    found = events.withColumn("day_note", F.min("note").over(same_day)).where("window_id is not null")
    note = F.when(F.col("at").isNotNull(), F.coalesce("day_note", "later_note"))
    return found.join(days, ["asset_id", "day"], "left").withColumn("note", note).select(
        "window_id", "asset_id", "note.note_id", "note.written_at",
        _hours_between(F.col("at"), F.col("note.written_at")).alias("hours_to_note"),
    )


def shared_incidents(cycles: DataFrame, incidents: DataFrame) -> DataFrame:
    """For every incident, how many other assets of its group ran, or had an incident, at the same time.

    ``same_type`` counts assets with an incident of a common type: an incident is entered under every
    combination of types that it shares one with, so the work grows with the combinations in use, not with
    how many assets run at once.  Incidents without a start or an end, or of an unknown cycle, touch nothing.
    """
    groups = cycles.groupBy("asset_id", "cycle_id").agg(F.first("asset_group").alias("asset_group"))
    names = F.transform(F.split(F.lower("incident_types"), ","), lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    types = F.array_sort(F.array_distinct(F.filter(names, lambda t: t != "")))
    logged = incidents.select(
        "window_id", "asset_id", "cycle_id", F.col("window_start_time").alias("start"), F.col("window_end_time").alias("end"),
        F.coalesce(F.array_join(types, ","), F.lit("")).alias("types"),
    ).distinct().join(groups, ["asset_id", "cycle_id"], "left").checkpoint()
    length = F.make_dt_interval(secs=F.col("duration_s").cast("decimal(18,6)"))
    ran = cycles.select(
        "asset_group", "asset_id", F.col("cycle_start_time").alias("start"), (F.col("cycle_start_time") + length).alias("end"),
    )
    in_use = logged.where("types != ''").select("types").distinct().withColumn("type", F.explode(F.split("types", ",")))
    sharing = in_use.join(in_use.withColumnRenamed("types", "asked_types"), "type").select("types", "asked_types").distinct()

    columns = ("asset_group", "among", "asset_id", "start", "end")

    def spans(frame: DataFrame, *among: Column | str) -> DataFrame:
        timed = frame.where("asset_group is not null and start <= end")
        return timed.withColumn("among", F.concat_ws(",", *among))

    running, affected, same_type = F.lit("running"), F.lit("affected"), F.lit("same_type")
    others = [spans(ran, running), spans(logged, affected), spans(logged.join(sharing, "types"), same_type, "asked_types")]
    asked = [spans(logged, running), spans(logged, affected), spans(logged.where("types != ''"), same_type, "types")]
    met = touching_assets(
        reduce(DataFrame.unionByName, [o.select(*columns) for o in others]),
        reduce(DataFrame.unionByName, [a.select(*columns, "window_id") for a in asked]),
    )
    counts = ("running", "affected", "same_type")
    met = met.groupBy("window_id").agg(*[F.sum(F.when(F.col("among").startswith(c), F.col("assets"))).alias(c) for c in counts])
    return logged.join(met, "window_id", "left").select(
        "window_id", "asset_id", "asset_group", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )
