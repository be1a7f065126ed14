"""Similar-incident retrieval and incident report jobs over the incident log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleet_health.operators import reports as rep
from fleet_health.operators import retrieval as ret
from fleet_health.plans.runs import metrics_document
from fleet_health.session import work_folder
from fleet_health.sources.tables import read_table

INDEX_COLUMNS = ["window_id", "asset_id", "cycle_id", "incident_types", "severity_score", "vector"]


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incident_log").dropDuplicates()


def incident_vectors(spark: SparkSession, folder: str) -> DataFrame:
    vectors = ret.incident_vectors(incidents(spark, folder))
    return vectors.select("window_id", *ret.VECTOR_FEATURES)


def case_index(spark: SparkSession, folder: str) -> DataFrame:
    """The standardized index as saved, with its fill values, means and scales beside it."""
    index, stats = ret.case_index(incidents(spark, folder))
    path = os.path.join(work_folder(spark, "case-index"), "case_index")
    save_case_index(spark, index, stats, path)
    return load_case_index(spark, path)[0]


def save_case_index(spark: SparkSession, index: DataFrame, stats: ret.CaseIndexStats, path: str) -> None:
    """Two tables: the vectors and the per-feature statistics (no serialized objects)."""
    index.select(*INDEX_COLUMNS).write.mode("overwrite").parquet(os.path.join(path, "vectors"))
    ret.index_stats_frame(spark, stats).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "stats"))


def load_case_index(spark: SparkSession, path: str) -> tuple[DataFrame, ret.CaseIndexStats]:
    vectors = spark.read.parquet(os.path.join(path, "vectors")).select(*INDEX_COLUMNS)
    stats = ret.index_stats_from_frame(spark.read.parquet(os.path.join(path, "stats")))
    return vectors, stats


def case_index_io(spark: SparkSession, folder: str) -> DataFrame:
    """Build, save and reload the index; the reloaded rows are returned."""
    index, stats = ret.case_index(incidents(spark, folder))
    path = os.path.join(work_folder(spark, "case-index-io"), "case_index")
    save_case_index(spark, index, stats, path)
    reloaded, _ = load_case_index(spark, path)
    return reloaded


def _index(spark: SparkSession, folder: str) -> DataFrame:
    index, _ = ret.case_index(incidents(spark, folder))
    return index.checkpoint()


def similar_cases(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Exact k nearest other incidents of every incident."""
    return ret.similar_cases(_index(spark, folder), k, exact=True)


def approx_similar_cases(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Approximate k nearest other incidents (one grid round, exact distances)."""
    return ret.similar_cases(_index(spark, folder), k, exact=False).select(
        "query_window_id", "rank", "case_window_id", "distance"
    )


def similar_case_table(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    index = _index(spark, folder)
    return ret.similar_case_table(ret.similar_cases(index, k), index)


def report_priority(spark: SparkSession, folder: str) -> DataFrame:
    return rep.report_priority(incidents(spark, folder))


def incident_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return rep.incident_evidence(incidents(spark, folder))


def recommended_tests(spark: SparkSession, folder: str) -> DataFrame:
    return rep.recommended_tests_table(incidents(spark, folder))


def grounding_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return rep.grounding_coverage(incidents(spark, folder))


def report_confidence(spark: SparkSession, folder: str, data_source: str = rep.PROCESSED_SOURCE) -> DataFrame:
    index = _index(spark, folder)
    return rep.report_confidence(incidents(spark, folder), ret.similar_cases(index, 3), data_source)


def reports_frame(spark: SparkSession, folder: str, data_source: str = rep.PROCESSED_SOURCE) -> DataFrame:
    index = _index(spark, folder)
    return rep.incident_reports(incidents(spark, folder), ret.similar_cases(index, 3), data_source)


def incident_reports(spark: SparkSession, folder: str, data_source: str = rep.PROCESSED_SOURCE) -> DataFrame:
    """Structured reports of every incident, written as a nested table."""
    reports = reports_frame(spark, folder, data_source)
    path = os.path.join(work_folder(spark, "reports"), "incident_reports")
    reports.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*rep.REPORT_COLUMNS)


def incident_briefs(spark: SparkSession, folder: str) -> DataFrame:
    """A Markdown brief per incident report, with the metrics of the saved timeline's run."""
    log = incidents(spark, folder)
    metrics = metrics_document(read_table(spark, folder, "fleet_timeline"), log)
    return rep.incident_briefs(reports_frame(spark, folder), log, metrics)


def incident_labels(spark: SparkSession, folder: str) -> DataFrame:
    return rep.incident_labels(read_table(spark, folder, "incident_log"), read_table(spark, folder, "fleet_timeline"))


def report_incident_lookup(spark: SparkSession, folder: str) -> DataFrame:
    log = incidents(spark, folder)
    return rep.report_incident_lookup(rep.report_priority(log), log)
