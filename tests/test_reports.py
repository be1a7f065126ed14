"""Incident reports: evidence, tests, confidence and labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import incidents, timeline
from fleet_health.operators import reports as rep


@pytest.fixture()
def one_incident(spark):
    return incidents(spark, [{
        "dataset_code": "d", "asset_id": "pack_31", "cycle_id": 57, "window_id": "pack_31-57-1",
        "incident_types": "low_voltage,high_temperature", "duration_s": 95.0, "sample_count": 17,
        "max_temperature_c": 51.3, "min_voltage_v": 2.71, "max_abs_current_a": 3.3, "severity_score": 5.0,
    }])


def test_labels(spark, one_incident):
    tl = timeline(spark, [{"asset_id": "A", "cycle_id": 1, "status": s, "predicted_alert": False, "actual_alert": False,
                           "actual_rul_cycles": 0} for s in ["inspect_soon", "Monitor ", None]])
    log = one_incident.unionByName(one_incident.withColumn("incident_types", F.lit("LOW_VOLTAGE, ,high_current,")))
    labels = {(r["kind"], r["raw_value"]): r["label"] for r in rep.incident_labels(log, tl).collect()}
    assert labels[("types", "low_voltage,high_temperature")] == "Low Voltage, High Temperature"
    assert labels[("types", "LOW_VOLTAGE, ,high_current,")] == "Low Voltage, High Current"
    assert labels[("status", "inspect_soon")] == "Inspect soon"
    assert labels[("status", "Monitor ")] == "Monitor"
    assert labels[("status", None)] == "Not available"
