"""The inspection briefing: every battery of the processed fleet, ranked, with its incident most worth reading about."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.operators import reports as rep
from fleet_health.operators import retrieval as ret
from fleet_health.operators import triage as tri
from fleet_health.operators.ranking import with_position
from fleet_health.plans.runs import metrics_document
from fleet_health.plans.training import model_free_timeline
from fleet_health.session import work_folder
from fleet_health.sources.tables import read_table

BRIEFING_COLUMNS = [
    "rank", "asset_id", "priority_score", "last_cycle", "rul", "health_score", "alert_level", "window_id", "min_voltage_v",
    "max_temperature_c", "max_abs_current_a", "confidence_score", "closest_window_id",
]


def asset_briefing(timeline: DataFrame, incidents: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per asset of the timeline, joined to the report of its most report-worthy incident.

    Assets without an incident stay, with confidence 0 and no incident.
    """
    ranked = with_position(tri.asset_priority(timeline), tri.priority_order(), "rank").select("rank", "asset_id", "priority_score")
    state = tri.asset_summary(timeline, tri.health_score(timeline)).drop("note")
    logged = incidents.select("window_id", "min_voltage_v", "max_temperature_c", "max_abs_current_a")
    closest = F.get("similar_window_ids", F.lit(0)).alias("closest_window_id")
    incident = reports.select("asset_id", "window_id", "confidence_score", closest).join(logged, "window_id")
    whole = ranked.join(state, "asset_id").join(incident, "asset_id", "left")
    return whole.fillna(0.0, "confidence_score").select(*BRIEFING_COLUMNS)


def write_briefing(spark: SparkSession, folder: str, out: str) -> None:
    """Write the ``briefing`` table and, for every asset with an incident, a text in ``briefs``."""
    timeline = model_free_timeline(spark, folder)
    incidents = read_table(spark, folder, "incident_log").dropDuplicates().checkpoint()
    index, _ = ret.case_index(incidents)
    neighbours = ret.similar_cases(index.checkpoint(), 3)
    # Neighbours are searched among all incidents; reports are written for the chosen ones only.
    chosen = incidents.join(rep.report_priority(incidents).select("window_id"), "window_id", "left_semi")
    chosen = chosen.join(timeline.select("asset_id").distinct(), "asset_id", "left_semi").select(*incidents.columns)
    reports = rep.incident_reports(chosen, neighbours).checkpoint()
    asset_briefing(timeline, incidents, reports).write.parquet(os.path.join(out, "briefing"))
    metrics = metrics_document(timeline, incidents)
    stated = {"alert precision": metrics["precision"], "alert recall": metrics["recall"], "evidence coverage": metrics["grounding"]}
    rep.incident_briefs(reports, chosen, stated).write.parquet(os.path.join(out, "briefs"))


def fleet_briefing(spark: SparkSession, folder: str) -> DataFrame:
    """Every battery with its rank, state, main incident and how far to trust the report on it."""
    out = work_folder(spark, "fleet-briefing")
    write_briefing(spark, folder, out)
    return spark.read.parquet(os.path.join(out, "briefing"))
