"""Scoring new cycles with saved models, and the briefing on the whole fleet."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from builders import cycles, timeline
from fleet_health.operators import triage as tri
from fleet_health.plans import briefing, daily
from fleet_health.sources.tables import read_processed


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_new_cycles_are_those_of_the_last_days(spark):
    start = lambda day, hour=0: dt.datetime(2025, 3, day, hour)
    rows = [("a", 1, start(1)), ("a", 2, start(10)), ("a", 3, start(10, 1)), ("b", 1, start(20)), ("b", 2, None)]
    known, new = daily.split_new_cycles(cycles(spark, [{"asset_id": a, "cycle_id": c, "cycle_start_time": t} for a, c, t in rows]), 10)
    names = lambda df: sorted((r["asset_id"], r["cycle_id"]) for r in df.collect())
    assert names(new) == [("a", 3), ("b", 1)]
    assert names(known) == [("a", 1), ("a", 2), ("b", 2)]


def test_results_depend_on_the_models_and_the_cycle_alone(spark, folder, tmp_path):
    history, incidents = read_processed(spark, folder)
    known, new = (df.checkpoint() for df in daily.split_new_cycles(history, 60))
    daily.train_and_save(spark, known, incidents, str(tmp_path))
    key = ["asset_id", "cycle_id"]
    results = lambda df: {tuple(r[k] for k in key): r.asDict() for r in daily.score_cycles(spark, df, incidents, str(tmp_path)).select(
        *key, "anomaly_score", "predicted_alert", "status", "predicted_rul_cycles").collect()}
    together, some = results(new), results(new.where("cycle_id % 3 = 0"))
    assert len(together) == new.count() > 0 and some
    assert all(together[k] == row for k, row in some.items())
    for row in together.values():
        assert 0 <= row["anomaly_score"] <= 1 and row["predicted_rul_cycles"] >= 0
        assert row["status"] == ("inspect soon" if row["predicted_alert"] else "monitor")


def test_models_need_known_cycles(spark, folder, tmp_path):
    history, incidents = read_processed(spark, folder)
    with pytest.raises(daily.NoKnownCyclesError):
        daily.train_and_save(spark, history.limit(0), incidents, str(tmp_path))


def test_alert_level_follows_the_last_alert_not_the_status(spark):
    saved = timeline(spark, [
        {"asset_id": a, "cycle_id": c, "predicted_alert": alert, "status": status, "predicted_rul_cycles": rul, "health_index_pct": 90.0,
         "actual_alert": False, "actual_rul_cycles": 1, "capacity_ah": 2.0}
        for a, c, alert, status, rul in [("a", 1, True, "inspect soon", 9.0), ("a", 2, False, "inspect soon", 2.5), ("b", 7, True, "monitor", 3.5)]
    ])
    rows = tri.asset_summary(saved, tri.health_score(saved)).orderBy("asset_id").collect()
    assert [(r["last_cycle"], r["rul"], r["health_score"], r["alert_level"]) for r in rows] == [(2, 2, 90.0, "Monitor"), (7, 4, 90.0, "Inspect soon")]


def test_briefing_ranks_every_asset(spark, folder, tmp_path):
    briefing.write_briefing(spark, folder, str(tmp_path))
    rows = spark.read.parquet(str(tmp_path / "briefing")).orderBy("rank").collect()
    history, incidents = read_processed(spark, folder)
    assert {r["asset_id"] for r in rows} == {r["asset_id"] for r in history.select("asset_id").distinct().collect()}
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["priority_score"] for r in rows] == sorted((r["priority_score"] for r in rows), reverse=True)
    logged = {r["window_id"]: r for r in incidents.collect()}
    with_incident = {r["asset_id"] for r in logged.values()}
    for r in rows:
        assert (r["window_id"] is not None) == (r["asset_id"] in with_incident)
        if r["window_id"]:
            assert r["max_temperature_c"] == logged[r["window_id"]]["max_temperature_c"]
            assert r["closest_window_id"] in logged and 0.05 <= r["confidence_score"] <= 0.95
        else:
            assert r["confidence_score"] == 0 and r["closest_window_id"] is None
    briefs = spark.read.parquet(str(tmp_path / "briefs")).collect()
    assert len(briefs) == sum(r["window_id"] is not None for r in rows) > 0
    for heading in ("## Evidence", "## Recommended diagnostics", "## Telemetry snapshot", "- alert precision: ", "- evidence coverage: "):
        assert all(heading in b["brief"] for b in briefs)
