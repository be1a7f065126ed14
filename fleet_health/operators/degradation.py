"""Degradation proxies and labels: capacity, resistance, health and remaining life.

Windows over an asset's cycles work on segments of its history, and values of the
whole asset are aggregates with one row per asset, so one long history is shared
by several tasks (``segments``).
The only fleet-wide value (the median resistance used for gaps) is a single
aggregate, brought to the driver as one number and applied as a literal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_health.functions.columns import clip, round_half_even
from fleet_health.operators.quantiles import exact_quantile
from fleet_health.operators.segments import in_segments, of_first_rows, own_rows, segment_order
from fleet_health.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class FailureRule:
    """A cycle is degraded when capacity falls or resistance rises past a share of its baseline."""

    baseline_rows: int = 5
    capacity_ratio: float = 0.8
    resistance_ratio: float = 1.5


@dataclass(frozen=True)
class HealthRule:
    baseline_cycles: int = 10


@dataclass(frozen=True)
class FadeRule:
    """Remaining life from the recent capacity fade toward an end-of-life capacity."""

    end_of_life_ah: float = 1.4
    window_rows: int = 5
    min_drop: float = 0.001


def proxy_resistance(cycles: DataFrame) -> Column:
    """Measured resistance, else the voltage spread over the peak current (zero current is missing)."""
    spread = F.col("voltage_max_v") - F.col("voltage_min_v")
    current = F.when(F.col("current_abs_max_a") != 0, F.col("current_abs_max_a"))
    proxy = F.try_divide(spread, current)
    if "internal_resistance_ohm" in cycles.columns:
        return F.coalesce(F.col("internal_resistance_ohm"), proxy)
    return proxy


def degradation_proxies(
    cycles: DataFrame, fill_resistance: float | None = None, fill_gaps: bool = True
) -> DataFrame:
    """Add ``capacity_ah`` and ``internal_resistance_ohm`` (proxies where not measured).

    ``fill_resistance`` is the fleet median of the filled resistance; it is computed
    here when not given.  With ``fill_gaps=False`` remaining gaps stay NULL.
    """
    out = cycles.withColumn(
        "capacity_ah", F.coalesce(F.col("discharge_capacity_proxy_ah"), F.col("throughput_ah"))
    ).withColumn("internal_resistance_ohm", proxy_resistance(cycles))
    if not fill_gaps:
        return out
    if fill_resistance is None:
        fill_resistance = exact_quantile(out, "internal_resistance_ohm", 0.5)
    if fill_resistance is None:
        return out
    return out.withColumn(
        "internal_resistance_ohm", F.coalesce(F.col("internal_resistance_ohm"), F.lit(float(fill_resistance)))
    )


def rul_labels(
    proxies: DataFrame, rule: FailureRule = FailureRule(), asset_key: list[str] | None = None
) -> DataFrame:
    """Add ``degraded``, ``failure_cycle``, ``actual_rul_cycles`` and ``censored``.

    Baselines are the medians of the asset's first rows; failure is the first of
    two consecutive degraded rows, else the asset's last cycle (then ``censored``).
    """
    keys = asset_key or ["asset_id"]
    ensure_checkpoint_dir(proxies.sparkSession)
    proxies = proxies.checkpoint()  # read four times below
    medians = {"_cap_base": F.median("capacity_ah"), "_res_base": F.median("internal_resistance_ohm")}
    with_base = proxies.join(of_first_rows(proxies, keys, rule.baseline_rows, F.lit(True), **medians), keys)
    degraded = F.coalesce(
        F.col("capacity_ah") <= F.lit(rule.capacity_ratio) * F.col("_cap_base"), F.lit(False)
    ) | F.coalesce(F.col("internal_resistance_ohm") >= F.lit(rule.resistance_ratio) * F.col("_res_base"), F.lit(False))
    judged = with_base.withColumn("degraded", degraded).select(*proxies.columns, "degraded")
    follows = F.coalesce(F.lead("degraded").over(segment_order(keys)), F.lit(False))
    pairs = own_rows(in_segments(judged.select(*keys, "cycle_id", "degraded"), keys, ["degraded"], after=1).withColumn("_next_degraded", follows))
    failures = pairs.groupBy(*keys).agg(
        F.min(F.when(F.col("degraded") & F.col("_next_degraded"), F.col("cycle_id"))).alias("_first_failure"), F.max("cycle_id").alias("_last")
    )
    out = judged.join(failures, keys).withColumn("failure_cycle", F.coalesce("_first_failure", "_last").cast("long"))
    return out.withColumn(
        "actual_rul_cycles", F.greatest(F.col("failure_cycle") - F.col("cycle_id"), F.lit(0)).cast("long")
    ).withColumn("censored", F.col("_first_failure").isNull()).select(
        *judged.columns, "failure_cycle", "actual_rul_cycles", "censored"
    )


def health_index(
    frame: DataFrame, rule: HealthRule = HealthRule(), asset_key: list[str] | None = None, column: str = "health_index_pct"
) -> DataFrame:
    """Add health as 100 * capacity / median of the asset's first valid capacities, in [0, 100]."""
    keys = asset_key or ["asset_id"]
    cap = F.col("capacity_ah")
    valid = cap.isNotNull() & (cap != 0)
    baseline = of_first_rows(frame.select(*keys, "cycle_id", "capacity_ah"), keys, rule.baseline_cycles, valid, _base=F.median("capacity_ah"))
    with_base = frame.join(baseline, keys, "left").select(*frame.columns, "_base")
    ratio = clip(F.lit(100.0) * cap / F.col("_base"), 0.0, 100.0)
    health = F.when(valid & (F.col("_base") > 0), round_half_even(ratio, 2)).otherwise(F.lit(0.0))
    return with_base.withColumn(column, health).drop("_base")


def fade_rate_rul(frame: DataFrame, rule: FadeRule = FadeRule(), asset_key: list[str] | None = None) -> DataFrame:
    """Add ``drop_per_cycle`` and ``fade_rul`` from the mean of recent capacity differences."""
    keys = asset_key or ["asset_id"]
    order = segment_order(keys)
    recent = order.rowsBetween(-(rule.window_rows - 1), 0)
    diff = F.coalesce(F.col("capacity_ah") - F.lag("capacity_ah").over(order), F.lit(0.0))
    # One row more than the mean covers, as the first change needs the row before it.
    with_diff = in_segments(frame, keys, ["capacity_ah"], before=rule.window_rows).withColumn("_diff", diff)
    drop = F.greatest(-F.avg("_diff").over(recent), F.lit(rule.min_drop))
    out = own_rows(with_diff.withColumn("drop_per_cycle", drop))
    rul = F.greatest((F.col("capacity_ah") - F.lit(rule.end_of_life_ah)) / F.col("drop_per_cycle"), F.lit(0.0))
    return out.withColumn("fade_rul", F.coalesce(rul, F.lit(0.0))).drop("_diff")


def incident_counts(incidents: DataFrame) -> DataFrame:
    """Per (asset, cycle): incident windows and their highest severity."""
    return incidents.groupBy("asset_id", "cycle_id").agg(
        F.count(F.lit(1)).alias("incident_window_count"), F.max("severity_score").alias("incident_severity_max")
    )


def with_incident_counts(cycles: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every cycle with the number and highest severity of its incidents, both 0 where it has none."""
    joined = cycles.join(incident_counts(incidents), ["asset_id", "cycle_id"], "left")
    return joined.withColumns(
        {
            "incident_window_count": F.coalesce(F.col("incident_window_count"), F.lit(0)).cast("long"),
            "incident_severity_max": F.coalesce(F.col("incident_severity_max"), F.lit(0.0)),
        }
    )


def training_table(
    cycles: DataFrame,
    incidents: DataFrame,
    rule: FailureRule = FailureRule(),
    fill_resistance: float | None = None,
) -> DataFrame:
    """Cycles with incident counts, alert label, capacity, resistance and remaining-life labels.

    Both inputs are expected without exact repeated rows.  Cycles without
    incidents stay, with count and severity 0.
    """
    labelled = with_incident_counts(cycles, incidents).withColumn("actual_alert", F.col("incident_window_count") > 0)
    return rul_labels(degradation_proxies(labelled, fill_resistance), rule)
