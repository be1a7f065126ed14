"""Triage over a small saved timeline with worked answers."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import timeline
from fleet_health.operators import triage as tri
from fleet_health.schemas import REPLAY_CURSORS


@pytest.fixture()
def small_timeline(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [
        (40, 1.50, 0.080, 0.10, False, "monitor", 13.0, 90.0),
        (41, 1.47, 0.081, 0.25, False, "monitor", 11.5, 88.0),
        (43, 1.41, 0.084, 0.88, True, "inspect soon", 9.0, 84.5),
    ]
    return timeline(spark, [
        {"asset_id": "A", "cycle_id": c, "cycle_start_time": base, "capacity_ah": cap, "internal_resistance_ohm": r,
         "anomaly_score": s, "predicted_alert": p, "status": st, "predicted_rul_cycles": rul,
         "actual_rul_cycles": 43 - c, "actual_alert": False, "health_index_pct": h}
        for c, cap, r, s, p, st, rul, h in rows
    ])


def test_threshold_band_and_priority(spark, small_timeline):
    assert tri.alert_threshold(small_timeline) == pytest.approx(0.88)
    band = tri.rul_band(tri.conform_timeline(small_timeline), confidence=0.86, mae=3.2).orderBy("cycle_id").collect()
    assert band[0]["band_high"] - band[0]["rul"] == pytest.approx(4.8)
    assert all(r["band_low"] <= r["rul"] <= r["band_high"] for r in band)
    priority = tri.asset_priority(small_timeline).first()
    assert priority["priority_score"] == pytest.approx(42 * 0.88 + 28 / 3 + 20 * 0.155, abs=1e-4)
    queue = tri.priority_queue(tri.asset_priority(small_timeline)).collect()
    assert [(r["rank"], r["asset_id"]) for r in queue] == [(1, "A")]


def test_conform_fills_gaps_and_clips(spark, small_timeline):
    gappy = small_timeline.withColumn("status", small_timeline["status"].substr(100, 1)).limit(3)
    out = tri.conform_timeline(gappy.fillna({}).replace("", None, subset=["status"])).orderBy("cycle_id").collect()
    assert [r["status"] for r in out] == ["monitor", "monitor", "inspect soon"]


def test_replay_cursor_before_first_cycle_gives_first_row(spark, small_timeline):
    cursors = spark.createDataFrame([("A", 7), ("A", 42), ("A", 42), ("A", 60), ("Z", 3)], REPLAY_CURSORS)
    out = {(r["asset_id"], r["cursor_cycle"]): r["cycle_id"] for r in tri.replay_asof(small_timeline, cursors).collect()}
    assert out == {("A", 7): 40, ("A", 42): 41, ("A", 60): 43}
    history = tri.replay_history(small_timeline, cursors, 0.88).collect()
    assert sorted((r["cursor_cycle"], r["cycle_id"]) for r in history) == [(42, 40), (42, 41), (60, 40), (60, 41), (60, 43)]


def test_focus_asset_and_handoff(spark, small_timeline):
    assert tri.focus_asset(small_timeline, "nope", "A").first()["reason"] == "report"
    assert tri.focus_asset(small_timeline).first()["reason"] == "top_score"
    handoff = tri.triage_handoff(tri.asset_priority(small_timeline), 0.88).first()
    assert handoff["queue"] == "immediate" and handoff["triggered"] is True
    assert handoff["health_action"] == "short_horizon" and handoff["diagnostics"] is True
    drivers = tri.risk_drivers(tri.asset_priority(small_timeline)).orderBy("position").collect()
    assert drivers[0]["driver"] == "anomaly" and drivers[0]["contribution"] == pytest.approx(37.0)
