"""Scoring between trainings: models learn from the cycles known so far, are saved, and judge the cycles that came since."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.ml import models as mdl
from fleet_health.operators import degradation as deg
from fleet_health.operators import scoring as sc
from fleet_health.operators.quantiles import exact_quantile
from fleet_health.session import work_folder
from fleet_health.sources.bundle import read_document, write_document
from fleet_health.sources.tables import read_processed

SCORE_COLUMNS = [
    "asset_id", "cycle_id", "cycle_start_time", "seen_asset", "anomaly_score", "predicted_alert", "status", "predicted_rul_cycles",
]


class NoKnownCyclesError(ValueError):
    """Models need cycles to learn from."""


def split_new_cycles(cycles: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """Known and new cycles; new ones started within the last ``days`` days of the table."""
    latest = cycles.agg(F.max("cycle_start_time").cast("string")).first()[0]
    is_new = F.coalesce(F.col("cycle_start_time") > F.lit(latest).cast("timestamp_ntz") - F.expr(f"interval {int(days)} days"), F.lit(False))
    return cycles.where(~is_new), cycles.where(is_new)


def train_and_save(spark: SparkSession, known: DataFrame, incidents: DataFrame, path: str) -> None:
    """Fit both models on the known cycles and their incidents, and save them with everything that scoring needs."""
    if known.isEmpty():
        raise NoKnownCyclesError("no cycles are older than the new ones")
    own = incidents.join(known.select("asset_id", "cycle_id"), ["asset_id", "cycle_id"], "left_semi")
    resistance = exact_quantile(deg.degradation_proxies(known, fill_gaps=False), "internal_resistance_ohm", 0.5)
    labelled = deg.training_table(known, own, fill_resistance=resistance).checkpoint()
    fill = sc.fit_feature_fill(labelled)
    mdl.save_rul_model(spark, mdl.fit_rul_model(labelled, fill), os.path.join(path, "rul_model"))
    mdl.save_anomaly_model(spark, mdl.fit_anomaly_model(labelled, fill), os.path.join(path, "anomaly_model"))
    write_document(spark, os.path.join(path, "proxies.json"), {"internal_resistance_ohm": resistance})


def score_cycles(spark: SparkSession, cycles: DataFrame, incidents: DataFrame, path: str) -> DataFrame:
    """Score cycles with saved models.  Each cycle's result depends on the cycle, its incidents and the models only."""
    resistance = read_document(spark, os.path.join(path, "proxies.json"))["internal_resistance_ohm"]
    features = deg.with_incident_counts(cycles, incidents)
    # Without a known resistance, gaps stay open here and the models' own fill values close them.
    features = deg.degradation_proxies(features, resistance, fill_gaps=resistance is not None)
    scored = mdl.predict_rul(mdl.load_rul_model(spark, os.path.join(path, "rul_model")), features)
    return mdl.score_anomaly(mdl.load_anomaly_model(spark, os.path.join(path, "anomaly_model")), scored)


def score_new_cycles(spark: SparkSession, folder: str, days: int = 60) -> DataFrame:
    """Alerts and remaining life of the cycles of the last ``days`` days, by models that never saw them."""
    cycles, incidents = read_processed(spark, folder)
    known, new = split_new_cycles(cycles.checkpoint(), days)
    path = work_folder(spark, "daily-models")
    train_and_save(spark, known, incidents, path)
    seen = known.select("asset_id").distinct().withColumn("seen_asset", F.lit(True))
    scored = score_cycles(spark, new, incidents, path).join(seen, "asset_id", "left").fillna(False, "seen_asset")
    return scored.select(*SCORE_COLUMNS)
