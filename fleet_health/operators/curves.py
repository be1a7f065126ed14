"""Discharge curves at even steps of charge, comparable between cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOAD_VOLTAGE_V = (0.5, 20.0)
STEPS = 20


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value) / F.size(values)


def discharge_curves(samples: DataFrame, steps: int = STEPS) -> DataFrame:
    """The load voltage of every discharge after each ``1 / steps`` of the charge that it drew in all.

    Readings of one moment become one, so repeated lines change nothing.  Between two readings the voltage is
    linear in charge.  Discharges that draw no charge have no curve.  A task holds the readings of one cycle,
    which is one physical discharge.
    """
    cycle = ["source_file", "cycle_id"]
    readings = samples.where(
        (F.col("cycle_id") > 0) & (F.col("step_type") == "discharge") & F.col("sample_time_s").isNotNull()
        & F.col("current_a").isNotNull() & F.col("voltage_load_v").between(*LOAD_VOLTAGE_V)
    ).select(F.col("source_member").alias("source_file"), "cycle_id", "sample_time_s", "voltage_load_v", "current_a")
    distinct = F.collect_set(F.struct("voltage_load_v", "current_a"))
    moments = readings.groupBy(*cycle, "sample_time_s").agg(F.array_sort(distinct).alias("read"))
    moments = moments.select(
        *cycle, "sample_time_s", _mean(F.col("read.voltage_load_v")).alias("voltage"),
        _mean(F.transform("read", lambda r: F.abs(r["current_a"]))).alias("current"),
    )
    in_time = Window.partitionBy(*cycle).orderBy("sample_time_s")
    upto, whole = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow), Window.partitionBy(*cycle)
    piece = (F.col("current") + F.lag("current").over(in_time)) / 2 * (F.col("sample_time_s") - F.lag("sample_time_s").over(in_time))
    drawn = moments.withColumn("piece", F.coalesce(piece / 3600.0, F.lit(0.0))).withColumn("charge", F.sum("piece").over(upto))
    drawn = drawn.select(
        *cycle, "voltage", "charge", F.lag("voltage").over(in_time).alias("voltage_before"), F.lag("charge").over(in_time).alias("charge_before"),
        F.max("charge").over(whole).alias("charge_ah"),
    ).where("charge_ah > 0")
    step_before, step = (F.floor(F.col(c) / F.col("charge_ah") * steps).cast("int") for c in ("charge_before", "charge"))
    # Each reading settles the steps that lie between the reading before it and itself; the first settles step 0.
    reached = F.when(F.col("charge_before").isNull(), F.array(F.lit(0))).when(step > step_before, F.sequence(step_before + 1, step))
    points = drawn.withColumn("step", F.explode(reached))
    share = (F.col("step") / steps * F.col("charge_ah") - F.col("charge_before")) / (F.col("charge") - F.col("charge_before"))
    voltage = F.col("voltage_before") + F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * (F.col("voltage") - F.col("voltage_before"))
    return points.select(
        *cycle, (F.col("step") * 100 / steps).cast("int").alias("drawn_pct"),
        F.when(F.col("step") == 0, F.col("voltage")).otherwise(voltage).alias("voltage_v"), "charge_ah",
    )
