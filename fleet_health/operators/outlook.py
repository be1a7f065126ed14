"""What lies ahead for the fleet: survival by cycle, replacement dates, and whether models still fit new cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health.functions.columns import nan_to_null
from fleet_health.operators.degradation import FailureRule, degradation_proxies, rul_labels, with_incident_counts
from fleet_health.operators.scoring import feature_columns
from fleet_health.schemas import MODEL_FEATURES
from fleet_health.session import ensure_checkpoint_dir

SECONDS_PER_DAY = 86400.0


def fleet_survival(cycles: DataFrame, rule: FailureRule = FailureRule()) -> DataFrame:
    """Kaplan-Meier survival of each asset group over cycle numbers.

    An asset counts as failed at the first of two degraded cycles in a row; one that never gets there leaves
    the group, unfailed, at its last cycle.  Only one row per group and cycle number enters the running
    product.  ``cycles`` must hold no repeated rows.
    """
    labelled = rul_labels(degradation_proxies(cycles), rule)
    assets = labelled.groupBy("asset_id").agg(
        F.min_by("asset_group", "cycle_id").alias("asset_group"), F.first("failure_cycle").alias("cycle_id"), F.first("censored").alias("left")
    )
    ends = assets.groupBy("asset_group", "cycle_id").agg(F.count_if(~F.col("left")).alias("failed"), F.count_if("left").alias("censored"))
    in_order = Window.partitionBy("asset_group").orderBy("cycle_id")
    at_risk = F.sum(F.col("failed") + F.col("censored")).over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    survivors = F.product(1 - F.col("failed") / F.col("at_risk")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ends.withColumn("at_risk", at_risk).select("asset_group", "cycle_id", "at_risk", "failed", "censored", survivors.alias("survival"))


def _seconds(interval: Column) -> Column:
    return interval.cast("interval second").cast("decimal(18,6)").cast("double")


def replacement_plan(cycles: DataFrame, timeline: DataFrame) -> DataFrame:
    """The date on which each asset's remaining life ends, at the pace at which it has been cycled so far.

    ``timeline`` gives the remaining life (``predicted_rul_cycles``) of every cycle.  Assets with fewer than
    two start times have no pace and no date.  ``cycles`` must hold no repeated rows.
    """
    life = timeline.groupBy("asset_id").agg(F.max_by("predicted_rul_cycles", "cycle_id").alias("rul"))
    pace = cycles.groupBy("asset_id").agg(
        F.max_by("asset_group", "cycle_id").alias("asset_group"), F.max("cycle_start_time").alias("last_start"),
        F.min("cycle_start_time").alias("first_start"), F.count("cycle_start_time").alias("starts"),
    )
    days = _seconds(F.col("last_start") - F.col("first_start")) / SECONDS_PER_DAY
    last_day = F.to_date("last_start")
    into_day = _seconds(F.col("last_start") - last_day.cast("timestamp_ntz")) / SECONDS_PER_DAY
    ahead = F.floor(into_day + F.col("rul") * F.col("days_per_cycle"))
    due = F.when(ahead <= F.date_diff(F.lit("9999-12-31").cast("date"), last_day), F.date_add(last_day, ahead.cast("int")))
    return (
        pace.join(life, "asset_id", "left")
        .withColumn("days_per_cycle", F.when(F.col("starts") > 1, days / (F.col("starts") - 1)))
        .select("asset_id", "asset_group", "rul", "last_start", "days_per_cycle", due.alias("due_date"))
    )


def order_plan(replacements: DataFrame) -> DataFrame:
    """Batteries to have ready per asset group and calendar month; those without a date under a null month."""
    month = F.trunc("due_date", "month").alias("month")
    return replacements.groupBy("asset_group", month).agg(F.count(F.lit(1)).alias("batteries"))


def _running_counts(values: DataFrame) -> DataFrame:
    """Add ``known_upto`` and ``new_upto``: each feature's counts over all values up to this one.

    The values are sorted over all tasks; each task sums its own run, and one row per feature and task
    carries the totals over.
    """
    ensure_checkpoint_dir(values.sparkSession)
    ordered = values.orderBy("feature", "value").withColumn("run", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("feature").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("feature", "run").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = ("known", "new")
    runs = ordered.groupBy("feature", "run").agg(*[F.sum(s).alias(s) for s in sides])
    runs = runs.select("feature", "run", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sides])
    summed = ordered.select("*", *[F.sum(s).over(within).alias(f"{s}_within") for s in sides]).join(runs, ["feature", "run"])
    return summed.select("feature", "value", *[(F.col(f"{s}_before") + F.col(f"{s}_within")).alias(f"{s}_upto") for s in sides])


def feature_drift(cycles: DataFrame, incidents: DataFrame, days: int = 60, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """How far each model feature has moved between older cycles and those of the last ``days`` days.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic.  Gaps are counted, not filled.  Neither input
    may hold repeated rows.
    """
    latest = cycles.agg(F.max("cycle_start_time")).first()[0]
    is_new = F.coalesce(F.col("cycle_start_time") > F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS"), F.lit(False))
    frame = feature_columns(degradation_proxies(with_incident_counts(cycles, incidents), fill_gaps=False), features)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), nan_to_null(F.col(f)).alias("value")) for f in features])
    values = frame.select(is_new.alias("is_new"), F.explode(pairs).alias("pair")).groupBy("pair.feature", "pair.value").agg(
        F.count_if(~F.col("is_new")).alias("known"), F.count_if("is_new").alias("new")
    )
    ensure_checkpoint_dir(cycles.sparkSession)
    values = values.checkpoint()  # read by the totals and by the running counts
    held = F.col("value").isNotNull()
    totals = values.groupBy("feature").agg(
        *[F.sum(F.when(held, F.col(s)).otherwise(0)).alias(f"{s}_values") for s in ("known", "new")],
        *[F.sum(F.when(held, 0).otherwise(F.col(s))).alias(f"{s}_missing") for s in ("known", "new")],
    )

    def middle(side: str) -> Column:
        """The mean of the two middle values, which are the same one for an odd count."""
        upto, n = F.col(f"{side}_upto"), F.col(f"{side}_values")
        low, high = (F.min(F.when(upto > F.floor(at / 2), F.col("value"))) for at in (n - 1, n))
        return F.when(F.first(n) > 0, (low + F.coalesce(high, low)) / 2).alias(f"{side}_median")

    apart = F.abs(F.try_divide("known_upto", "known_values") - F.try_divide("new_upto", "new_values"))
    measured = _running_counts(values.where(held)).join(F.broadcast(totals), "feature").groupBy("feature").agg(
        middle("known"), middle("new"), F.max(apart).alias("distance")
    )
    return totals.join(measured, "feature", "left").select(
        "feature", "known_values", "new_values", "known_missing", "new_missing", "known_median", "new_median", "distance"
    )
