"""Hand-worked answers of scoring, quality, sample and triage operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import incidents, timeline
from fleet_health.functions.columns import parse_number
from fleet_health.operators import degradation as deg
from fleet_health.operators import reports as rep
from fleet_health.operators import scoring as sc
from fleet_health.operators import triage as tri
from fleet_health.sources.tables import processed_input_report

SAVED = {"predicted_alert": False, "actual_alert": False, "actual_rul_cycles": 1, "status": "monitor"}


def saved(spark, rows):
    return timeline(spark, [{**SAVED, **row} for row in rows])


def test_numbers_ignore_white_space_around_them(spark):
    texts = ["\t3.5", "3.5 \r\n", " -1e2\t", "3 5", "NAN", "", None, "1.5d"]
    frame = spark.createDataFrame([(t,) for t in texts], "raw string")
    assert [r[0] for r in frame.select(parse_number(frame["raw"])).collect()] == [3.5, 3.5, -100.0, None, None, None, None, None]


def test_only_plain_decimal_numbers_are_read(spark):
    texts = ["1f", "0x1.0p3", "Infinity", "-1e999", "1.2.3", "--1", "+.5", "5.", "1E+2"]
    frame = spark.createDataFrame([(t,) for t in texts], "raw string").select(parse_number(F.col("raw")).alias("n"))
    assert [r.n for r in frame.collect()] == [None] * 6 + [0.5, 5.0, 100.0]


def test_fill_values_are_medians(spark):
    frame = spark.createDataFrame([(1.0, True, None), (2.0, False, None), (9.0, None, None), (None, True, None)], "a double, b boolean, c double")
    fill = sc.fit_feature_fill(frame, ["a", "b", "c"])
    assert fill.values == {"a": 2.0, "b": 1.0, "c": 0.0}
    assert fill.filled == {"a": 1, "b": 1, "c": 4}
    assert [tuple(r) for r in sc.apply_feature_fill(frame, fill).collect()][3] == (2.0, 1.0, 0.0)


def test_signals_weigh_both_correlations(spark):
    # up rises with life (correlation 1) and does not follow the alerts; alarm is the alert itself; flat is constant.
    rows = [(1.0, 1.0, 5.0, 1, True), (2.0, 0.0, 5.0, 2, False), (3.0, 0.0, 5.0, 3, False), (4.0, 1.0, 5.0, 4, True), (None, None, 5.0, 9, True)]
    frame = spark.createDataFrame(rows, "up double, alarm double, flat double, actual_rul_cycles long, actual_alert boolean")
    found = {r["feature"]: (r["signal"], r["share"], r["rank"]) for r in sc.feature_signals(frame, ["flat", "alarm", "up"]).collect()}
    assert found == {"up": (0.65, 0.65, 1), "alarm": (0.35, 0.35, 2), "flat": (0.0, 0.0, 3)}


def test_life_from_recent_fade(spark):
    capacity = [2.0, 1.9, None, 1.6, 1.5]
    faded = deg.fade_rate_rul(saved(spark, [{"asset_id": "a", "cycle_id": c, "capacity_ah": v} for c, v in enumerate(capacity)]))
    rows = faded.orderBy("cycle_id").collect()
    # Changes count as 0, -0.1, 0, 0 and -0.1; the fade is their mean so far, and at least 0.001.
    assert [r["drop_per_cycle"] for r in rows] == pytest.approx([0.001, 0.05, 0.1 / 3, 0.025, 0.04])
    assert [r["fade_rul"] for r in rows] == pytest.approx([600.0, 10.0, 0.0, 8.0, 2.5])


def test_flagged_cycles_keep_the_saved_status(spark):
    rows = [("a", 1, 0.8, None, True, None), ("a", 2, 0.79999, 4.0, False, "monitor"), ("b", 1, 0.95, 3.14159, False, "Monitor "), ("b", 2, None, 1.0, True, None)]
    frame = saved(spark, [
        {"asset_id": a, "cycle_id": c, "anomaly_score": s, "predicted_rul_cycles": r, "actual_alert": o, "status": t, "capacity_ah": 1.5}
        for a, c, s, r, o, t in rows
    ])
    found = sorted(tuple(r) for r in tri.flagged_cycles(frame, 0.8).collect())
    assert found == [("a", 1, 0.8, 100.0, "Yes", None), ("b", 1, 0.95, 3.142, "No", "Monitor ")]


def test_risk_map_marks_the_first_three(spark):
    frame = saved(spark, [
        {"asset_id": a, "cycle_id": 1, "anomaly_score": s, "health_index_pct": h} for a, s, h in
        [("a", 0.1, 49.9), ("b", 0.4, 50.0), ("c", 0.6, 80.0), ("d", 0.9, 90.0), ("e", None, None)]
    ])
    found = {r["asset_id"]: (r["low_health"], r["high_score"], r["top_three"], r["score_cut"]) for r in tri.fleet_risk_map(tri.asset_priority(frame)).collect()}
    cut = pytest.approx(0.63)
    assert found == {
        "a": (True, False, False, cut), "b": (False, False, True, cut), "c": (False, False, True, cut), "d": (False, True, True, cut),
        "e": (False, False, False, cut),
    }


def test_recent_cycles_count_from_the_last(spark):
    frame = saved(spark, [{"asset_id": "a", "cycle_id": c, "anomaly_score": c / 7, "capacity_ah": 2.0} for c in (1, 5, 9)])
    found = tri.recent_cycles(tri.conform_timeline(frame), 2).orderBy("recency").collect()
    assert [(r["recency"], r["cycle_id"], r["anomaly_score"], r["health_index_pct"], r["status"]) for r in found] == [
        (1, 9, 1.286, 100.0, "monitor"), (2, 5, 0.714, 100.0, "monitor")
    ]


def test_reports_find_the_most_severe_incident_of_their_cycle(spark):
    log = incidents(spark, [
        {"dataset_code": "d", "asset_id": "a", "cycle_id": c, "window_id": w, "incident_types": "low_voltage", "severity_score": s}
        for c, w, s in [(1, "w1", 2.0), (2, "w3", 5.0), (2, "w2", 5.0), (2, "w4", 4.0)]
    ])
    reports = spark.createDataFrame([("a", 2, "w4"), ("b", 1, "w9")], "asset_id string, cycle_id long, window_id string")
    found = {r["report_window_id"]: (r["match_window_id"], r["match_severity"]) for r in rep.report_incident_lookup(reports, log).collect()}
    assert found == {"w4": ("w2", 5.0), "w9": (None, None)}


def test_input_report_counts_repeats(spark):
    cycles = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 1.0), ("a", 1, 2.0), ("a", 2, 1.0)], "asset_id string, cycle_id long, x double")
    log = spark.createDataFrame([("w", 1), ("v", 1)], "window_id string, y int")
    found = {r["table_name"]: tuple(r)[1:] for r in processed_input_report(cycles, log).collect()}
    assert found == {"cycle_stats": (4, 3, 3), "incident_log": (2, 2, 0)}
