"""Run-level jobs: metrics, the training run and its bundle, lineage and quality checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.ml import isolation_forest as iso
from fleet_health.ml import models as mdl
from fleet_health.operators import evaluation as ev
from fleet_health.operators import quality as qa
from fleet_health.operators import reports as rep
from fleet_health.operators import retrieval as ret
from fleet_health.plans import training as trn
from fleet_health.schemas import MODEL_FEATURES, TABLE_SCHEMAS, TIMELINE
from fleet_health.session import work_folder
from fleet_health.sources import bundle as bnd
from fleet_health.sources.tables import read_table, table_path

PROJECT_TABLES = list(TABLE_SCHEMAS)
METRIC_PLACES = 4


def metrics_document(
    timeline: DataFrame,
    incidents: DataFrame,
    data_source: str = rep.PROCESSED_SOURCE,
    evaluation_mode: str = "saved timeline",
) -> dict:
    """Run metrics as a dict of scalars; each value is one aggregate over the whole table."""
    counts = timeline.agg(F.count_distinct("asset_id").alias("a"), F.count(F.lit(1)).alias("c")).first()
    rates = ev.alert_rates(timeline).first()
    mae = ev.rul_mae(timeline).first()["mae"]
    lead = ev.alert_lead_time(timeline).where(F.col("asset_id") == "ALL").first()["lead_cycles"]
    grounding = rep.grounding_coverage(incidents).where(F.col("window_id") == "ALL").first()["grounding_coverage"]
    incident_count = incidents.select("window_id").distinct().count()

    def r(x: float) -> float:
        return float(round(x, METRIC_PLACES)) if x is not None else 0.0

    return {
        "data_source": data_source,
        "evaluation_mode": evaluation_mode,
        "asset_count": int(counts["a"]),
        "cycle_count": int(counts["c"]),
        "incident_count": int(incident_count),
        "precision": r(rates["precision"]),
        "recall": r(rates["recall"]),
        "false_positive_rate": r(rates["false_positive_rate"]),
        "mae": r(mae),
        "lead_time": r(lead),
        "grounding": r(grounding),
    }


METRIC_SCHEMA = (
    "data_source string, evaluation_mode string, asset_count bigint, cycle_count bigint, incident_count bigint, "
    "precision double, recall double, false_positive_rate double, mae double, lead_time double, grounding double"
)
METRIC_FIELDS = [f.split(" ")[0] for f in METRIC_SCHEMA.split(", ")]


def metrics_frame(spark: SparkSession, doc: dict) -> DataFrame:
    return spark.createDataFrame([tuple(doc[f] for f in METRIC_FIELDS)], METRIC_SCHEMA)


def model_card(metrics: dict, signals: list[dict] | None = None) -> dict:
    """What the scores come from, how well they did, and what they must not be taken for."""
    return {
        "purpose": "Rank batteries for inspection and estimate how many cycles they have left.",
        "models": {
            "remaining_life": {"method": "gradient-boosted trees", "target": "cycles until capacity or resistance passes its limit", "seed": mdl.SEED},
            "anomaly": {"method": "isolation forest", "target": "how unusual a cycle is in the fleet", "trees": iso.ForestParams().n_trees},
        },
        "features": list(MODEL_FEATURES),
        "feature_signals": signals or [],
        "evaluation": metrics,
        "limits": [
            "Remaining life is judged against a limit on capacity and resistance, not against observed failures.",
            "A high score says that a cycle is unusual, not that it is dangerous.",
        ],
    }


def run_metrics(
    spark: SparkSession, folder: str, data_source: str = rep.PROCESSED_SOURCE, evaluation_mode: str = "saved timeline"
) -> DataFrame:
    """One row of run metrics over the saved timeline; also written as a document beside the model card."""
    timeline = read_table(spark, folder, "fleet_timeline")
    incidents = read_table(spark, folder, "incident_log").dropDuplicates()
    doc = metrics_document(timeline, incidents, data_source, evaluation_mode)
    out = work_folder(spark, "run-metrics")
    bnd.write_document(spark, os.path.join(out, "metrics.json"), doc)
    bnd.write_document(spark, os.path.join(out, "model_card.json"), model_card(doc))
    return metrics_frame(spark, doc)


def holdout_metrics(spark: SparkSession, folder: str, n_folds: int | None = 5) -> DataFrame:
    """How the models do on assets they never saw: one row per score threshold, and one for the alerts as predicted.

    Run metrics repeat on every row.  Metrics, counts and the error of every asset are also written as an
    evaluation report.
    """
    holdout = mdl.holdout_predictions(trn.labelled_cycles(spark, folder), n_folds).checkpoint()
    incidents = read_table(spark, folder, "incident_log").dropDuplicates()
    mode = holdout.select("evaluation_mode").first()["evaluation_mode"]
    doc = metrics_document(holdout, incidents, evaluation_mode=mode)
    as_predicted = ev.confusion_matrix(holdout).withColumn("threshold", F.lit(None).cast("double"))
    counts = ev.threshold_counts(holdout).unionByName(as_predicted)
    result = counts.select(
        "threshold", "tp", "fp", "tn", "fn", *ev.rounded_rates(),
        F.lit(mode).alias("evaluation_mode"),
        *[F.lit(doc[name]).cast("long").alias(name) for name in ("asset_count", "cycle_count")],
        (F.col("tp") + F.col("fn")).alias("observed"),
        F.lit(doc["incident_count"]).cast("long").alias("incident_count"),
        *[F.lit(doc[name]).alias(name) for name in ("grounding", "mae", "lead_time")],
    ).checkpoint()
    report = os.path.join(work_folder(spark, "holdout-metrics"), "evaluation_report")
    curve = [row.asDict() for row in result.select("threshold", "tp", "fp", "tn", "fn").collect()]
    bnd.write_document(spark, os.path.join(report, "metrics.json"), {"metrics": doc, "thresholds": curve})
    ev.asset_errors(holdout).write.parquet(os.path.join(report, "asset_errors"))
    return result


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Order-independent content fingerprints of the delivered project tables."""
    parts = [qa.table_fingerprint(spark.read.parquet(table_path(folder, name)), name) for name in PROJECT_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of the data folder with its size and content hash."""
    return qa.file_inventory(spark, folder)


def bundle_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """One fingerprint of the data folder's inventory (a ``manifest.json`` is left out)."""
    return qa.bundle_fingerprint(qa.file_inventory(spark, folder))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Maintenance notes holding something shaped like a credential; scan counts are written alongside."""
    notes = read_table(spark, folder, "maintenance_notes")
    summary = qa.secret_scan_summary(notes).first().asDict()
    bnd.write_document(spark, os.path.join(work_folder(spark, "secret-scan"), "scan_summary.json"), summary)
    return qa.secret_scan(notes)


# ---------------------------------------------------------------- bundles


def _focus_report(reports: DataFrame, priority: DataFrame) -> dict | None:
    """The report of the fleet's most report-worthy incident (highest priority, then asset)."""
    top = priority.orderBy(F.desc("priority"), F.asc("asset_id")).limit(1).select("window_id")
    row = reports.join(top, "window_id", "inner").first()
    if row is None:
        return None
    doc = row.asDict(recursive=True)
    return {k: v for k, v in doc.items() if k != "similar_distances"}


def lineage(spark: SparkSession, folder: str, names: list[str]) -> list[dict]:
    """Input lineage: path, rows, columns and content digest of each input table."""
    out = []
    for name in names:
        fp = qa.table_fingerprint(spark.read.parquet(table_path(folder, name)), name).first()
        out.append({"table": name, "path": table_path(folder, name), "rows": fp["row_count"],
                    "columns": fp["columns"], "digest": fp["digest"]})
    return out


def timeline_bundle(spark: SparkSession, folder: str, out_dir: str) -> dict:
    """Bundle a saved timeline with its incidents, reports and metrics."""
    timeline = read_table(spark, folder, "fleet_timeline")
    incidents = read_table(spark, folder, "incident_log").dropDuplicates()
    index, _ = ret.case_index(incidents)
    reports = rep.incident_reports(incidents, ret.similar_cases(index.checkpoint(), 3)).checkpoint()
    metrics = metrics_document(timeline, incidents)
    # The bundle's focus report is drawn from incidents on cycles the timeline holds.
    on_timeline = incidents.join(timeline.select("asset_id", "cycle_id"), ["asset_id", "cycle_id"], "left_semi")
    report = _focus_report(reports, rep.report_priority(on_timeline))
    documents = {"metrics": metrics, **({"report": report} if report else {})}
    return bnd.write_bundle(
        spark,
        out_dir,
        {"fleet_timeline": timeline, "incidents": incidents, "incident_reports": reports},
        documents,
        lineage=lineage(spark, folder, ["fleet_timeline", "incident_log"]),
        parameters={"similar_cases_k": 3, "data_source": rep.PROCESSED_SOURCE},
    )


def read_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The timeline of a freshly written bundle, read only after the bundle validates."""
    out = os.path.join(work_folder(spark, "bundle"), "bundle")
    timeline_bundle(spark, folder, out)
    loaded = bnd.read_bundle(spark, out)
    return loaded["fleet_timeline"].select(*TIMELINE.fieldNames())


def score_fleet_run(spark: SparkSession, folder: str, out_dir: str, n_folds: int | None = 5) -> DataFrame:
    """The training run: label, evaluate out of fold, fit on all cycles, score, report, bundle."""
    labelled = trn.labelled_cycles(spark, folder)
    holdout = mdl.holdout_predictions(labelled, n_folds).checkpoint()
    timeline, rul, anomaly = trn.fleet_timeline_from_models(labelled)
    timeline = timeline.checkpoint()
    incidents = read_table(spark, folder, "incident_log").dropDuplicates()
    index, _ = ret.case_index(incidents)
    reports = rep.incident_reports(incidents, ret.similar_cases(index.checkpoint(), 3)).checkpoint()
    mode = holdout.select("evaluation_mode").first()["evaluation_mode"]
    metrics = metrics_document(holdout, incidents, evaluation_mode=mode)
    timeline_counts = timeline.agg(F.count_distinct("asset_id").alias("a"), F.count(F.lit(1)).alias("c")).first()
    metrics.update({"asset_count": int(timeline_counts["a"]), "cycle_count": int(timeline_counts["c"])})
    evaluation = {
        "threshold_curve": [r.asDict() for r in ev.threshold_curve(holdout).collect()],
        "confusion_matrix": ev.confusion_matrix(holdout).first().asDict(),
    }
    quality = [r.asDict() for r in qa.quality_checks(timeline, incidents).collect()]
    signals = [r.asDict() for r in trn.sc.feature_signals(labelled).orderBy("rank").collect()]
    report = _focus_report(reports, rep.report_priority(incidents)) or {}
    bnd.write_bundle(
        spark,
        out_dir,
        {"fleet_timeline": timeline, "incidents": incidents, "holdout_predictions": holdout,
         "incident_reports": reports, "asset_errors": ev.asset_errors(holdout)},
        {"metrics": metrics, "evaluation_report": evaluation, "data_quality_report": {"checks": quality},
         "model_card": model_card(metrics, signals),
         "report": report},
        models={
            "rul_model": lambda p: mdl.save_rul_model(spark, rul, p),
            "anomaly_model": lambda p: mdl.save_anomaly_model(spark, anomaly, p),
        },
        lineage=lineage(spark, folder, ["cycle_stats", "incident_log"]),
        parameters={"n_folds": n_folds, "seed": mdl.SEED, "alert_quantile": anomaly.quantile,
                    "holdout_alert_quantile": trn.sc.HOLDOUT_ALERT_QUANTILE, "trees": 200},
    )
    return spark.read.schema(TIMELINE).parquet(os.path.join(out_dir, "fleet_timeline"))


def score_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """The whole training run into a fresh bundle; returns the written timeline."""
    return score_fleet_run(spark, folder, os.path.join(work_folder(spark, "score-fleet"), "bundle"))


def write_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Run training into a bundle and return the bundle's file inventory."""
    out = os.path.join(work_folder(spark, "score-fleet"), "bundle")
    score_fleet_run(spark, folder, out)
    return qa.file_inventory(spark, out)
