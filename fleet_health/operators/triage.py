"""Triage over a scored fleet timeline: conform, rank, explain and hand off.

The timeline holds one row per (asset, cycle).  Per-asset summaries are
single aggregates with ``max_by``/``min_by`` (partial aggregation before the
shuffle, so a hot asset costs one row per task), per-asset sequences use one
window partitioned by asset, and fleet-wide scalars (thresholds, quantiles)
are single aggregates applied as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health.functions.columns import clip, clip_or_zero, round_half_even, status_label
from fleet_health.operators.degradation import FadeRule, HealthRule, fade_rate_rul, health_index
from fleet_health.operators.ranking import with_position
from fleet_health.operators.scoring import ALERT_QUANTILE, INSPECT, MONITOR, fit_quantile
from fleet_health.operators.segments import of_first_rows, segment_of

INSPECT_LABEL = "Inspect soon"


@dataclass(frozen=True)
class PriorityWeights:
    """Weights of the inspection priority (they sum to 1; the score is scaled to 0..100)."""

    anomaly: float = 0.42
    inspect_rate: float = 0.28
    health_loss: float = 0.20
    incident_rate: float = 0.10


DEFAULT_WEIGHTS = PriorityWeights()
QUEUE_SIZE = 8
CONCENTRATION_QUEUE_SIZE = 10


# ---------------------------------------------------------------- conforming


def conform_timeline(timeline: DataFrame, fade: FadeRule = FadeRule(), health: HealthRule = HealthRule()) -> DataFrame:
    """Fill status, predicted remaining life and health gaps; clip given health to [0, 100]."""
    with_fade = fade_rate_rul(timeline, fade)
    with_health = health_index(with_fade, health, column="_health_from_capacity")
    status = F.coalesce(
        F.col("status"), F.when(F.col("predicted_alert"), F.lit(INSPECT)).otherwise(F.lit(MONITOR))
    )
    return with_health.withColumns(
        {
            "status": status,
            "predicted_rul_cycles": F.coalesce(F.col("predicted_rul_cycles"), F.col("fade_rul")),
            "health_index_pct": F.coalesce(clip(F.col("health_index_pct"), 0.0, 100.0), F.col("_health_from_capacity")),
        }
    ).drop("_health_from_capacity", "drop_per_cycle", "fade_rul")


def rul_band(conformed: DataFrame, confidence: float | None = None, mae: float | None = None) -> DataFrame:
    """A band around predicted remaining life: max(rul * max(0.08, 0.45 * (1 - c)), 1.5 * mae)."""
    c = 0.65 if not confidence else float(confidence)
    m = 3.0 if mae is None else float(mae)
    rul = F.col("predicted_rul_cycles")
    margin = F.greatest(rul * F.lit(max(0.08, 0.45 * (1.0 - c))), F.lit(1.5 * m))
    return conformed.select(
        "asset_id",
        "cycle_id",
        rul.alias("rul"),
        F.greatest(rul - margin, F.lit(0.0)).alias("band_low"),
        (rul + margin).alias("band_high"),
    )


# ---------------------------------------------------------------- thresholds


def alert_threshold_frame(timeline: DataFrame, q: float = ALERT_QUANTILE) -> DataFrame:
    """The threshold a timeline was scored with: lowest alerted score, else its q quantile."""
    source = "alerted"
    threshold = timeline.where("predicted_alert").agg(F.min("anomaly_score")).first()[0]
    if threshold is None:
        source, threshold = "quantile", fit_quantile(timeline, "anomaly_score", q)
    return timeline.sparkSession.range(1).select(
        round_half_even(F.lit(threshold).cast("double"), 3).alias("threshold"), F.lit(source).alias("source")
    )


def alert_threshold(timeline: DataFrame, q: float = ALERT_QUANTILE) -> float | None:
    return alert_threshold_frame(timeline, q).first()["threshold"]


def approx_alert_threshold(timeline: DataFrame, q: float = ALERT_QUANTILE, accuracy: int = 100000) -> DataFrame:
    """Approximate q quantile of the scores (rank error about 1 / accuracy) and the rows at or above it."""
    threshold = fit_quantile(timeline.where(F.col("anomaly_score").isNotNull()), "anomaly_score", q, accuracy)
    return timeline.agg(
        F.lit(threshold).cast("double").alias("threshold"),
        F.count_if(F.col("anomaly_score") >= F.lit(threshold)).alias("flagged"),
    )


def flagged_cycles(timeline: DataFrame, threshold: float | None) -> DataFrame:
    """Cycles whose score reaches the threshold, with saved status and observed flag."""
    conformed = conform_timeline(timeline.withColumn("_saved_status", F.col("status")))
    return conformed.where(F.col("anomaly_score") >= F.lit(threshold)).select(
        "asset_id",
        "cycle_id",
        round_half_even(F.col("anomaly_score"), 3).alias("anomaly_score"),
        round_half_even(F.col("predicted_rul_cycles"), 3).alias("predicted_rul_cycles"),
        F.when(F.col("actual_alert"), F.lit("Yes")).otherwise(F.lit("No")).alias("observed"),
        F.col("_saved_status").alias("status"),
    )


# ---------------------------------------------------------------- replay


def replay_history(timeline: DataFrame, cursors: DataFrame, threshold: float | None) -> DataFrame:
    """Each distinct cursor's history up to the cursor, marking breaches and observed incidents."""
    requests = cursors.select("asset_id", "cursor_cycle").distinct()
    rows = timeline.select("asset_id", "cycle_id", "anomaly_score", "actual_alert")
    joined = requests.join(rows, "asset_id", "inner").where(F.col("cycle_id") <= F.col("cursor_cycle"))
    return joined.select(
        "asset_id",
        "cursor_cycle",
        "cycle_id",
        "anomaly_score",
        F.coalesce(F.col("anomaly_score") >= F.lit(threshold), F.lit(False)).alias("breach"),
        F.col("actual_alert").alias("observed"),
    )


def replay_asof(timeline: DataFrame, cursors: DataFrame) -> DataFrame:
    """For each cursor, the asset's last row at or before it, else the asset's first row.

    Cursors and rows are merged into one sequence per asset (rows before cursors on equal cycles); a running
    ``last`` picks the current row, so no pairs are built.  A long history is cut into segments, and cursors
    ahead of a segment's first row take the last row of an earlier segment.
    """
    payload = ["cycle_id", "anomaly_score", "status", "health_index_pct"]
    rows = timeline.select(
        "asset_id", segment_of("cycle_id").alias("_segment"), F.col("cycle_id").alias("_pos"), F.lit(0).alias("_kind"), F.struct(*payload).alias("_row")
    )
    marks = cursors.select("asset_id", "cursor_cycle").distinct().select(
        "asset_id", segment_of("cursor_cycle").alias("_segment"), F.col("cursor_cycle").alias("_pos"), F.lit(1).alias("_kind"),
        F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"),
    )
    merged = rows.unionByName(marks)
    so_far = Window.partitionBy("asset_id", "_segment").orderBy("_pos", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    picked = merged.withColumn("_pick", F.last("_row", ignorenulls=True).over(so_far)).where(F.col("_kind") == 1)

    # One row per segment, with the last row of all segments before it and the asset's first row.
    ends = merged.groupBy("asset_id", "_segment").agg(
        F.max_by("_row", F.when(F.col("_kind") == 0, F.col("_pos"))).alias("_end"), F.min_by("_row", F.when(F.col("_kind") == 0, F.col("_pos"))).alias("_start")
    )
    order = Window.partitionBy("asset_id").orderBy("_segment")
    before = F.last("_end", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first("_start", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    carried = ends.select("asset_id", "_segment", F.coalesce(before, first).alias("_carried"))
    found = picked.join(carried, ["asset_id", "_segment"]).withColumn("_pick", F.coalesce("_pick", "_carried")).where("_pick is not null")
    return found.select("asset_id", F.col("_pos").alias("cursor_cycle"), *[F.col(f"_pick.{c}").alias(c) for c in payload])


# ---------------------------------------------------------------- per-asset state


def latest_state(timeline: DataFrame) -> DataFrame:
    """Each asset's health, score, remaining life and status at its last cycle, as saved."""
    last = F.max_by(
        F.struct("health_index_pct", "anomaly_score", "predicted_rul_cycles", "status"), F.col("cycle_id")
    )
    return timeline.groupBy("asset_id").agg(F.max("cycle_id").alias("latest_cycle"), last.alias("_s")).select(
        "asset_id",
        "latest_cycle",
        F.col("_s.health_index_pct").alias("latest_health_index"),
        F.col("_s.anomaly_score").alias("latest_anomaly_score"),
        F.col("_s.predicted_rul_cycles").alias("latest_predicted_rul_cycles"),
        F.col("_s.status").alias("latest_status"),
    )


def health_score(timeline: DataFrame, early_cycles: int = 10) -> DataFrame:
    """One health number per asset: last health, else last capacity over the early peak, else 0."""
    cap = F.col("capacity_ah")
    peaks = of_first_rows(timeline, ["asset_id"], early_cycles, cap.isNotNull(), _peak=F.max("capacity_ah"))
    per_asset = timeline.groupBy("asset_id").agg(
        F.max_by("health_index_pct", F.when(F.col("health_index_pct").isNotNull(), F.col("cycle_id"))).alias("_h"),
        F.max_by(cap, F.when(cap.isNotNull() & (cap != 0), F.col("cycle_id"))).alias("_last_cap"),
    ).join(peaks, "asset_id", "left")
    ratio = clip(F.try_divide(F.col("_last_cap"), F.col("_peak")), 0.0, 1.0) * F.lit(100.0)
    score = F.coalesce(
        round_half_even(F.col("_h"), 1), round_half_even(ratio, 1), F.lit(0.0)
    )
    return per_asset.select("asset_id", score.alias("health_score"))


def asset_priority(timeline: DataFrame, weights: PriorityWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Per asset: counts, peak score, latest health and the 0..100 inspection priority."""
    per_asset = timeline.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("cycle_count"),
        F.max("cycle_id").alias("latest_cycle"),
        F.count_if(F.col("predicted_alert")).alias("inspect_cycles"),
        F.count_if(F.col("actual_alert")).alias("observed_incidents"),
        F.max("anomaly_score").alias("max_anomaly_score"),
        F.max_by(F.struct("health_index_pct", "predicted_rul_cycles", "status"), F.col("cycle_id")).alias("_last"),
    )
    inspect_rate = F.col("inspect_cycles") / F.col("cycle_count")
    incident_rate = F.col("observed_incidents") / F.col("cycle_count")
    health_loss = (F.lit(100.0) - F.col("latest_health_index")) / F.lit(100.0)
    priority = F.lit(100.0) * (
        F.lit(weights.anomaly) * clip_or_zero(F.col("max_anomaly_score"))
        + F.lit(weights.inspect_rate) * clip_or_zero(inspect_rate)
        + F.lit(weights.health_loss) * clip_or_zero(health_loss)
        + F.lit(weights.incident_rate) * clip_or_zero(incident_rate)
    )
    return per_asset.withColumns(
        {
            "latest_health_index": F.col("_last.health_index_pct"),
            "latest_predicted_rul_cycles": F.col("_last.predicted_rul_cycles"),
            "latest_status": F.col("_last.status"),
        }
    ).withColumn("priority_score", priority).drop("_last")


PRIORITY_COLUMNS = [
    "asset_id",
    "cycle_count",
    "latest_cycle",
    "inspect_cycles",
    "observed_incidents",
    "max_anomaly_score",
    "latest_health_index",
    "priority_score",
]


def priority_order() -> list[Column]:
    return [
        F.col("priority_score").desc_nulls_last(),
        F.col("inspect_cycles").desc_nulls_last(),
        F.col("max_anomaly_score").desc_nulls_last(),
        F.col("latest_cycle").desc_nulls_last(),
        F.col("asset_id").asc(),
    ]


def priority_queue(priority: DataFrame, row_count: int = QUEUE_SIZE) -> DataFrame:
    """The top ``row_count`` assets by priority (a distributed top-k), with their rank."""
    top = priority.orderBy(*priority_order()).limit(row_count)
    # At most row_count rows: ranking them in one partition is bounded by the queue size.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*priority_order())).cast("int"))
    return ranked.select(
        "rank",
        "asset_id",
        round_half_even(F.col("priority_score"), 1).alias("priority_score"),
        "inspect_cycles",
        round_half_even(F.col("max_anomaly_score"), 3).alias("max_anomaly_score"),
        "latest_cycle",
        round_half_even(F.col("latest_health_index"), 1).alias("latest_health_index"),
    )


def ranked_assets(priority: DataFrame) -> DataFrame:
    """Every asset with its position in the full priority order (a distributed sort)."""
    return with_position(priority, priority_order(), "rank")


def risk_drivers(priority: DataFrame, weights: PriorityWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Each asset's priority split into its four weighted drivers (the anomaly term unclipped)."""
    inspect_rate = clip_or_zero(F.col("inspect_cycles") / F.col("cycle_count"))
    incident_rate = clip_or_zero(F.col("observed_incidents") / F.col("cycle_count"))
    health_loss = clip_or_zero((F.lit(100.0) - F.col("latest_health_index")) / F.lit(100.0))
    score = F.coalesce(F.col("max_anomaly_score"), F.lit(0.0))

    def driver(name: str, weight: float, value: Column, evidence: Column) -> Column:
        return F.struct(
            F.lit(name).alias("driver"),
            round_half_even(F.lit(round(100.0 * weight, 6)) * value, 1).alias("contribution"),
            evidence.alias("evidence"),
        )

    drivers = F.array(
        driver("anomaly", weights.anomaly, score,
               F.format_string("peak anomaly score %.3f", round_half_even(score, 3))),
        driver("inspect_rate", weights.inspect_rate, inspect_rate,
               F.format_string("%d of %d cycles alerted", F.col("inspect_cycles"), F.col("cycle_count"))),
        driver("health_loss", weights.health_loss, health_loss,
               F.format_string("latest health %.1f%%", round_half_even(F.coalesce(F.col("latest_health_index"), F.lit(0.0)), 1))),
        driver("incident_rate", weights.incident_rate, incident_rate,
               F.format_string("%d of %d cycles with an observed incident", F.col("observed_incidents"), F.col("cycle_count"))),
    )
    long = priority.select("asset_id", F.inline(drivers))
    order = Window.partitionBy("asset_id").orderBy(F.desc("contribution"), F.asc("driver"))
    return long.withColumn("position", F.row_number().over(order).cast("int")).select(
        "asset_id", "driver", "contribution", "position", "evidence"
    )


def triage_handoff(priority: DataFrame, threshold: float | None) -> DataFrame:
    """Four decisions per asset: queue urgency, inspection trigger, health action, diagnostics."""
    ranked = ranked_assets(priority)
    triggered = F.coalesce(F.col("max_anomaly_score") >= F.lit(threshold), F.lit(False)) | (
        status_label(F.col("latest_status")) == F.lit(INSPECT_LABEL)
    )
    queue = (
        F.when(F.col("rank") <= 3, F.lit("immediate"))
        .when(F.col("priority_score") >= 60, F.lit("same_day"))
        .otherwise(F.lit("routine"))
    )
    action = (
        F.when(F.coalesce(F.col("latest_health_index") < 50, F.lit(False)), F.lit("capacity_review"))
        .when(F.coalesce(F.col("latest_predicted_rul_cycles") <= 10, F.lit(False)), F.lit("short_horizon"))
        .otherwise(F.lit("trend_watch"))
    )
    return ranked.select(
        "asset_id",
        "rank",
        queue.alias("queue"),
        triggered.alias("triggered"),
        action.alias("health_action"),
        (triggered | (F.col("observed_incidents") > 0)).alias("diagnostics"),
    )


def priority_sort_key() -> Column:
    """A struct whose ascending order is the priority order (for ``min_by``)."""
    return F.struct(
        (-F.col("priority_score")).alias("p"),
        (-F.col("inspect_cycles")).alias("i"),
        F.col("max_anomaly_score").isNull().alias("s_missing"),
        (-F.col("max_anomaly_score")).alias("s"),
        (-F.col("latest_cycle")).alias("c"),
        F.col("asset_id").alias("a"),
    )


def decision_ledger(priority: DataFrame, threshold: float | None) -> DataFrame:
    """One row of fleet pressure: alerting assets, alert total, assets at threshold, top asset."""
    pressure = priority.agg(
        F.count_if(F.col("inspect_cycles") > 0).alias("assets_with_alerts"),
        F.coalesce(F.sum("inspect_cycles"), F.lit(0)).cast("long").alias("alert_total"),
        F.count_if(F.coalesce(F.col("max_anomaly_score") >= F.lit(threshold), F.lit(False))).alias(
            "assets_at_threshold"
        ),
        F.min_by(F.col("asset_id"), priority_sort_key()).alias("top_asset"),
    )
    state = F.when(F.col("alert_total") > 0, F.lit("Active queue")).otherwise(F.lit("Watchlist only"))
    return pressure.select(
        "assets_with_alerts", "alert_total", "assets_at_threshold", state.alias("queue_state"), "top_asset"
    )


def fleet_risk_map(priority: DataFrame, score_cut: float | None = None, health_cut: float = 50.0) -> DataFrame:
    """Latest health against peak score per asset, with cut lines and the top three marked."""
    cut = score_cut
    if cut is None:
        cut = fit_quantile(priority, "max_anomaly_score", 0.7)
    first = [row["asset_id"] for row in priority.orderBy(*priority_order()).limit(3).collect()]
    return priority.select(
        "asset_id",
        "latest_health_index",
        "max_anomaly_score",
        F.lit(cut).cast("double").alias("score_cut"),
        F.coalesce(F.col("latest_health_index") < F.lit(health_cut), F.lit(False)).alias("low_health"),
        F.coalesce(F.col("max_anomaly_score") >= F.lit(cut), F.lit(False)).alias("high_score"),
        F.col("asset_id").isin(first).alias("top_three"),
    )


def asset_summary(conformed: DataFrame, health: DataFrame) -> DataFrame:
    """One line per asset: last cycle, remaining life, health score and alert level.

    The level follows the alert at the last cycle, not the saved status text.
    """
    last = conformed.groupBy("asset_id").agg(
        F.max("cycle_id").alias("last_cycle"),
        F.max_by(F.col("predicted_rul_cycles"), F.col("cycle_id")).alias("_rul"),
        F.when(F.max_by("predicted_alert", "cycle_id"), INSPECT_LABEL).otherwise("Monitor").alias("alert_level"),
    )
    joined = last.join(health, "asset_id", "left")
    rul = F.rint(F.col("_rul")).cast("long")
    note = F.format_string(
        "%s at cycle %d: %s, health %.1f, about %s cycles of life left",
        F.col("asset_id"),
        F.col("last_cycle"),
        F.col("alert_level"),
        F.col("health_score"),
        F.coalesce(rul.cast("string"), F.lit("unknown")),
    )
    return joined.select("asset_id", "last_cycle", rul.alias("rul"), "health_score", "alert_level", note.alias("note"))


def fleet_kpis(timeline: DataFrame, threshold: float | None) -> DataFrame:
    """Headline counts: assets, cycles, inspection queue, flagged and observed cycles.

    One per-asset aggregate (which also yields each asset's latest status) feeds
    one fleet aggregate, so the timeline is read once.
    """
    flagged = F.coalesce(F.col("anomaly_score") >= F.lit(threshold), F.lit(False))
    per_asset = timeline.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(F.col("actual_alert")).alias("observed"),
        F.count_if(flagged & F.col("actual_alert")).alias("both"),
        F.max_by(F.col("status"), F.col("cycle_id")).alias("latest_status"),
    )
    return per_asset.agg(
        F.count(F.lit(1)).alias("asset_count"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("cycle_count"),
        F.count_if(status_label(F.col("latest_status")) == F.lit(INSPECT_LABEL)).alias("queue_count"),
        F.coalesce(F.sum("flagged"), F.lit(0)).cast("long").alias("flagged_cycles"),
        F.coalesce(F.sum("observed"), F.lit(0)).cast("long").alias("observed_cycles"),
        F.coalesce(F.sum("both"), F.lit(0)).cast("long").alias("flagged_observed"),
    )


def alert_coverage(timeline: DataFrame) -> DataFrame:
    """Per asset: predicted alerts, observed incidents and cycles with both."""
    return timeline.groupBy("asset_id").agg(
        F.count_if(F.col("predicted_alert")).alias("predicted"),
        F.count_if(F.col("actual_alert")).alias("observed"),
        F.count_if(F.col("predicted_alert") & F.col("actual_alert")).alias("both"),
    )


def recent_cycles(conformed: DataFrame, n: int = 8) -> DataFrame:
    """The last ``n`` cycles of every asset (a per-asset top-n, limited before the shuffle)."""
    order = Window.partitionBy("asset_id").orderBy(F.desc("cycle_id"))
    recent = conformed.withColumn("recency", F.row_number().over(order).cast("int")).where(F.col("recency") <= n)
    return recent.select(
        "asset_id",
        "recency",
        "cycle_id",
        round_half_even(F.col("health_index_pct"), 3).alias("health_index_pct"),
        round_half_even(F.col("internal_resistance_ohm"), 3).alias("internal_resistance_ohm"),
        round_half_even(F.col("anomaly_score"), 3).alias("anomaly_score"),
        round_half_even(F.col("predicted_rul_cycles"), 3).alias("predicted_rul_cycles"),
        "status",
    )


def focus_asset(timeline: DataFrame, requested_asset: str | None = None, report_asset: str | None = None) -> DataFrame:
    """The requested asset if known, else the report's, else the asset of the top-scoring row."""
    requested = F.coalesce(F.col("asset_id") == F.lit(requested_asset), F.lit(False))
    reported = F.coalesce(F.col("asset_id") == F.lit(report_asset), F.lit(False))
    pick = timeline.select("asset_id", "anomaly_score", "cycle_id", requested.alias("_req"), reported.alias("_rep"))
    best = pick.orderBy(
        F.desc("_req"), F.desc("_rep"), F.col("anomaly_score").desc_nulls_last(), F.desc("cycle_id"), F.asc("asset_id")
    ).limit(1)
    reason = F.when(F.col("_req"), F.lit("requested")).when(F.col("_rep"), F.lit("report")).otherwise(F.lit("top_score"))
    return best.select("asset_id", reason.alias("reason"))
