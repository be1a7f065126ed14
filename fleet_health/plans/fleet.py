"""Triage and evaluation jobs over a saved fleet timeline.

Each job reads the folder's ``fleet_timeline`` (and, where needed, replay
cursors or the incident log) with declared schemas and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_health.operators import evaluation as ev
from fleet_health.operators import triage as tri
from fleet_health.sources.tables import read_table


def timeline(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fleet_timeline")


def conform_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The timeline with status, remaining-life and health gaps filled and health clipped."""
    return tri.conform_timeline(timeline(spark, folder)).select(
        "asset_id", "cycle_id", "status", "predicted_rul_cycles", "actual_rul_cycles", "actual_alert",
        "health_index_pct",
    )


def fade_rate_rul(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining life from each asset's recent capacity fade."""
    from fleet_health.operators.degradation import fade_rate_rul as fade

    return fade(timeline(spark, folder)).select("asset_id", "cycle_id", "drop_per_cycle", "fade_rul")


def rul_band(spark: SparkSession, folder: str, confidence: float | None = None, mae: float | None = None) -> DataFrame:
    """A confidence band around every predicted remaining life."""
    return tri.rul_band(tri.conform_timeline(timeline(spark, folder)), confidence, mae)


def alert_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The alert threshold the saved timeline was scored with."""
    return tri.alert_threshold_frame(timeline(spark, folder))


def approx_alert_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The alert threshold from an approximate quantile, for very large score tables."""
    return tri.approx_alert_threshold(timeline(spark, folder))


def flagged_cycles(spark: SparkSession, folder: str, threshold: float | None = None) -> DataFrame:
    """Cycles whose score reaches the (recovered) alert threshold."""
    tl = timeline(spark, folder)
    cut = tri.alert_threshold(tl) if threshold is None else threshold
    return tri.flagged_cycles(tl, cut)


def replay_history(spark: SparkSession, folder: str, threshold: float | None = None) -> DataFrame:
    """Each replay request's history up to its cursor."""
    tl = timeline(spark, folder)
    cut = tri.alert_threshold(tl) if threshold is None else threshold
    return tri.replay_history(tl, read_table(spark, folder, "replay_cursors"), cut)


def replay_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each replay cursor's current row."""
    return tri.replay_asof(timeline(spark, folder), read_table(spark, folder, "replay_cursors"))


def latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset's state at its last cycle."""
    return tri.latest_state(timeline(spark, folder))


def health_score(spark: SparkSession, folder: str) -> DataFrame:
    """One health number per asset."""
    return tri.health_score(timeline(spark, folder))


def asset_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Every asset's inspection priority."""
    return tri.asset_priority(timeline(spark, folder)).select(*tri.PRIORITY_COLUMNS)


def priority_queue(spark: SparkSession, folder: str, row_count: int = tri.QUEUE_SIZE) -> DataFrame:
    """The inspection queue: the top assets by priority."""
    return tri.priority_queue(tri.asset_priority(timeline(spark, folder)), row_count)


def risk_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each asset's priority split into its four drivers."""
    return tri.risk_drivers(tri.asset_priority(timeline(spark, folder)))


def triage_handoff(spark: SparkSession, folder: str, threshold: float | None = None) -> DataFrame:
    """Four triage decisions per asset."""
    tl = timeline(spark, folder)
    cut = tri.alert_threshold(tl) if threshold is None else threshold
    return tri.triage_handoff(tri.asset_priority(tl), cut)


def decision_ledger(spark: SparkSession, folder: str, threshold: float | None = None) -> DataFrame:
    """Fleet pressure summary."""
    tl = timeline(spark, folder)
    cut = tri.alert_threshold(tl) if threshold is None else threshold
    return tri.decision_ledger(tri.asset_priority(tl), cut)


def fleet_risk_map(spark: SparkSession, folder: str, score_cut: float | None = None) -> DataFrame:
    """Latest health against peak anomaly per asset."""
    return tri.fleet_risk_map(tri.asset_priority(timeline(spark, folder)), score_cut)


def asset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary line per asset."""
    tl = timeline(spark, folder)
    return tri.asset_summary(tri.conform_timeline(tl), tri.health_score(tl))


def fleet_kpis(spark: SparkSession, folder: str, threshold: float | None = None) -> DataFrame:
    """Headline fleet counts."""
    tl = timeline(spark, folder)
    cut = tri.alert_threshold(tl) if threshold is None else threshold
    return tri.fleet_kpis(tl, cut)


def alert_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset predicted alerts against observed incidents."""
    return tri.alert_coverage(timeline(spark, folder))


def recent_cycles(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """The last cycles of every asset."""
    return tri.recent_cycles(tri.conform_timeline(timeline(spark, folder)), n)


def focus_asset(
    spark: SparkSession, folder: str, requested_asset: str | None = None, report_asset: str | None = None
) -> DataFrame:
    """The asset to focus on."""
    return tri.focus_asset(timeline(spark, folder), requested_asset, report_asset)


# ---------------------------------------------------------------- evaluation


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ev.confusion_matrix(timeline(spark, folder))


def alert_rates(spark: SparkSession, folder: str) -> DataFrame:
    return ev.alert_rates(timeline(spark, folder))


def rul_mae(spark: SparkSession, folder: str) -> DataFrame:
    return ev.rul_mae(timeline(spark, folder))


def alert_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return ev.alert_lead_time(timeline(spark, folder))


def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    return ev.threshold_curve(timeline(spark, folder))


def asset_errors(spark: SparkSession, folder: str) -> DataFrame:
    return ev.asset_errors(timeline(spark, folder))


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Range checks on the timeline and presence of incidents."""
    from fleet_health.operators.quality import quality_checks as checks

    return checks(timeline(spark, folder), read_table(spark, folder, "incident_log"))
