"""Run-level reports: metrics on unseen assets, briefs that state the run's metrics, the saved case index."""

from __future__ import annotations

import os

import pytest

from fleet_health.plans import retrieval, runs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_holdout_metrics_count_every_cycle_at_every_threshold(spark, folder):
    rows = runs.holdout_metrics(spark, folder, n_folds=2).collect()
    curve = sorted((r for r in rows if r["threshold"] is not None), key=lambda r: r["threshold"])
    assert len(rows) == 22 and [r["threshold"] for r in curve] == [i / 20 for i in range(21)]
    for r in rows:
        assert r["tp"] + r["fn"] == r["observed"]
        assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["cycle_count"]
        assert r["precision"] == pytest.approx(r["tp"] / max(1, r["tp"] + r["fp"]), abs=5e-5)
    alerts = [r["tp"] + r["fp"] for r in curve]
    assert alerts[0] == rows[0]["cycle_count"] and alerts == sorted(alerts, reverse=True)


def test_briefs_state_the_run_metrics(spark, folder):
    metrics = runs.run_metrics(spark, folder).first()
    brief = retrieval.incident_briefs(spark, folder).first()["brief"]
    for name in ("precision", "recall", "grounding"):
        assert f"- {name}: {metrics[name]}" in brief.splitlines()


def test_case_index_has_one_vector_per_incident(spark, folder):
    index = retrieval.case_index(spark, folder)
    assert index.count() == retrieval.incidents(spark, folder).select("window_id").distinct().count()
    assert {len(r["vector"]) for r in index.select("vector").collect()} == {10}
