"""Labelling, scoring and model jobs over processed cycles and incidents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.ml import models as mdl
from fleet_health.operators import degradation as deg
from fleet_health.operators import scoring as sc
from fleet_health.operators import triage as tri
from fleet_health.schemas import TIMELINE
from fleet_health.session import work_folder
from fleet_health.sources.saved import saved_table
from fleet_health.sources.tables import processed_input_report, read_processed, read_required, read_table, table_path

KEY = ["asset_id", "cycle_id"]


def labelled_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """The training table: cycles with incident counts, proxies and remaining-life labels.

    It is saved once for all model jobs that run on the same files.
    """
    inputs = [table_path(folder, name) for name in ("cycle_stats", "incident_log")]
    return saved_table(spark, "training-table", inputs, lambda: deg.training_table(*read_processed(spark, folder)))


def read_processed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and repeated-key rows of the processed tables (both must exist and hold rows)."""
    cycles = read_required(spark, folder, "cycle_stats")
    incidents = read_required(spark, folder, "incident_log")
    return processed_input_report(cycles, incidents)


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_cycles(spark, folder).select(
        "asset_id", "cycle_id", "capacity_ah", "internal_resistance_ohm", "incident_window_count",
        "incident_severity_max", "actual_alert", "failure_cycle", "actual_rul_cycles",
    )


def degradation_proxies(spark: SparkSession, folder: str) -> DataFrame:
    cycles = read_table(spark, folder, "cycle_stats").dropDuplicates()
    return deg.degradation_proxies(cycles).select("asset_id", "cycle_id", "capacity_ah", "internal_resistance_ohm")


def rul_labels(spark: SparkSession, folder: str) -> DataFrame:
    cycles = read_table(spark, folder, "cycle_stats").dropDuplicates()
    return deg.rul_labels(deg.degradation_proxies(cycles)).select(
        "asset_id", "cycle_id", "degraded", "failure_cycle", "actual_rul_cycles"
    )


def health_index(spark: SparkSession, folder: str) -> DataFrame:
    cycles = read_table(spark, folder, "cycle_stats").dropDuplicates()
    return deg.health_index(deg.degradation_proxies(cycles, fill_gaps=False)).select(
        "asset_id", "cycle_id", "health_index_pct"
    )


def impute_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fill values of the fifteen model features; they are also saved for later scoring."""
    fill = sc.fit_feature_fill(labelled_cycles(spark, folder))
    table = sc.feature_fill_table(spark, fill)
    table.write.mode("overwrite").parquet(os.path.join(work_folder(spark, "fill-values"), "fill_values"))
    return table


def rule_scores(cycles: DataFrame) -> DataFrame:
    return cycles.withColumn("raw_score", sc.rule_raw_score(cycles))


def normalize_scores(spark: SparkSession, folder: str) -> DataFrame:
    cycles = read_table(spark, folder, "cycle_stats").dropDuplicates()
    return sc.normalize_scores(rule_scores(cycles)).select("asset_id", "cycle_id", "raw_score", "anomaly_score")


def quantile_alerts(spark: SparkSession, folder: str, q: float = sc.ALERT_QUANTILE) -> DataFrame:
    cycles = read_table(spark, folder, "cycle_stats").dropDuplicates()
    scored = sc.normalize_scores(rule_scores(cycles)).checkpoint()
    return sc.quantile_alerts(scored, q).select(
        "asset_id", "cycle_id", "anomaly_score", "threshold", "predicted_alert", "status"
    )


def feature_signals(spark: SparkSession, folder: str) -> DataFrame:
    return sc.feature_signals(labelled_cycles(spark, folder))


def model_free_timeline_frame(spark: SparkSession, folder: str) -> DataFrame:
    """A fleet timeline without models: rule score, quantile alerts, fade-rate life and health."""
    labelled = labelled_cycles(spark, folder)
    scored = sc.normalize_scores(rule_scores(labelled))
    threshold = sc.fit_quantile(scored, "anomaly_score", sc.ALERT_QUANTILE)
    alerted = scored.withColumns(sc.alert_columns(F.col("anomaly_score"), threshold))
    faded = deg.fade_rate_rul(alerted).withColumn("predicted_rul_cycles", F.col("fade_rul"))
    healthy = deg.health_index(faded)
    return healthy.select(*[F.col(f.name).cast(f.dataType) for f in TIMELINE.fields])


def model_free_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The model-free timeline, written as the timeline table."""
    timeline = model_free_timeline_frame(spark, folder)
    path = os.path.join(work_folder(spark, "model-free-timeline"), "fleet_timeline")
    timeline.write.mode("overwrite").parquet(path)
    return spark.read.schema(TIMELINE).parquet(path)


def model_free_queue(spark: SparkSession, folder: str, row_count: int = tri.QUEUE_SIZE) -> DataFrame:
    """The inspection queue of the processed fleet, ranked on the model-free timeline."""
    return tri.priority_queue(tri.asset_priority(model_free_timeline(spark, folder)), row_count)


# ---------------------------------------------------------------- models


def rul_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the remaining-life regressor, save it with its fill values, predict every cycle."""
    labelled = labelled_cycles(spark, folder)
    model = mdl.fit_rul_model(labelled)
    mdl.save_rul_model(spark, model, os.path.join(work_folder(spark, "rul-model"), "rul_model"))
    return mdl.predict_rul(model, labelled).select(
        "asset_id", "cycle_id", "actual_rul_cycles", "predicted_rul_cycles"
    )


def anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the isolation forest, save it with its score range and threshold, score every cycle."""
    labelled = labelled_cycles(spark, folder)
    model = mdl.fit_anomaly_model(labelled)
    mdl.save_anomaly_model(spark, model, os.path.join(work_folder(spark, "anomaly-model"), "anomaly_model"))
    return mdl.rate_scores(model, model.training_scores, clip_unit=False).select(
        "asset_id", "cycle_id", "raw_score", "anomaly_score", "predicted_alert", "status"
    )


def holdout_predictions(spark: SparkSession, folder: str, n_folds: int | None = 5) -> DataFrame:
    """Out-of-fold predictions: every asset scored by models fitted on other assets only."""
    return mdl.holdout_predictions(labelled_cycles(spark, folder), n_folds)


def fleet_timeline_from_models(labelled: DataFrame) -> tuple[DataFrame, mdl.RulModel, mdl.AnomalyModel]:
    """Final fit on all cycles and the twelve-column timeline it produces."""
    fill = sc.fit_feature_fill(labelled)
    rul = mdl.fit_rul_model(labelled, fill)
    anomaly = mdl.fit_anomaly_model(labelled, fill)
    scored = mdl.score_anomaly(anomaly, mdl.predict_rul(rul, labelled), clip_unit=False)
    timeline = deg.health_index(scored)
    return timeline.select(*[F.col(f.name).cast(f.dataType) for f in TIMELINE.fields]), rul, anomaly
