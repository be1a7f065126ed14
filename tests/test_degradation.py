"""Capacity, resistance, remaining-life labels, health and score normalization."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import cycles, incidents
from fleet_health.operators import degradation as deg
from fleet_health.operators import scoring as sc


def test_failure_is_first_of_two_degraded_cycles(spark):
    caps = [2, 2, 2, 2, 2, 1.5, 2, 1.5, 1.5]
    rows = [{"asset_id": "A", "cycle_id": i + 1, "discharge_capacity_proxy_ah": float(c)} for i, c in enumerate(caps)]
    out = deg.rul_labels(deg.degradation_proxies(cycles(spark, rows))).orderBy("cycle_id").collect()
    assert {r["failure_cycle"] for r in out} == {8}
    assert [r["actual_rul_cycles"] for r in out] == [7, 6, 5, 4, 3, 2, 1, 0, 0]
    assert out[0]["censored"] is False


def test_never_failing_asset_fails_at_its_last_cycle(spark):
    rows = [{"asset_id": "A", "cycle_id": i + 1} for i in range(4)]
    out = deg.rul_labels(deg.degradation_proxies(cycles(spark, rows))).collect()
    assert {r["failure_cycle"] for r in out} == {4} and all(r["censored"] for r in out)


def test_zero_capacity_gives_zero_health(spark):
    rows = [{"asset_id": "A", "cycle_id": i + 1, "discharge_capacity_proxy_ah": 0.0} for i in range(3)]
    out = deg.health_index(deg.degradation_proxies(cycles(spark, rows))).collect()
    assert [r["health_index_pct"] for r in out] == [0.0, 0.0, 0.0]


def test_resistance_proxy_and_fleet_median_fill(spark):
    rows = [
        {"asset_id": "A", "cycle_id": 1, "internal_resistance_ohm": None, "voltage_max_v": 8.0, "voltage_min_v": 4.0,
         "current_abs_max_a": 2.0},
        {"asset_id": "A", "cycle_id": 2, "internal_resistance_ohm": None, "current_abs_max_a": 0.0},
        {"asset_id": "A", "cycle_id": 3, "internal_resistance_ohm": 1.0},
    ]
    out = {r["cycle_id"]: r["internal_resistance_ohm"] for r in deg.degradation_proxies(cycles(spark, rows)).collect()}
    assert out[1] == pytest.approx(2.0) and out[3] == 1.0 and out[2] == pytest.approx(1.5)


def test_equal_raw_scores_give_zero_scores_and_all_alerts(spark):
    rows = [{"asset_id": "A", "cycle_id": i + 1} for i in range(5)]
    scored = sc.normalize_scores(cycles(spark, rows).withColumn("raw_score", F.lit(7.0)))
    out = sc.quantile_alerts(scored).collect()
    assert all(r["anomaly_score"] == 0 and r["threshold"] == 0 and r["predicted_alert"] for r in out)


def test_training_table_counts_incidents(spark):
    rows = [{"asset_id": "A", "cycle_id": i + 1} for i in range(3)]
    log = incidents(spark, [
        {"dataset_code": "alt_fleet", "asset_id": "A", "cycle_id": 2, "window_id": "A-2-1", "incident_types": "low_voltage",
         "severity_score": 1.5},
    ])
    out = {r["cycle_id"]: r for r in deg.training_table(cycles(spark, rows), log).collect()}
    assert out[2]["incident_window_count"] == 1 and out[2]["actual_alert"] is True
    assert out[1]["incident_window_count"] == 0 and out[1]["incident_severity_max"] == 0.0
