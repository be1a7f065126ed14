"""Plan checks: the hot paths stay in the JVM, scans read only what they need, shuffles stay few."""

from __future__ import annotations

import os
from fleet_health.operators import triage as tri
from fleet_health.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_timeline_scan_is_pruned(spark, data_dir):
    tl = read_table(spark, os.path.join(data_dir, "sf0.001"), "fleet_timeline")
    text = plan(tri.fleet_kpis(tl, 0.5))
    assert "ReadSchema" in text and "capacity_ah" not in text and "health_index_pct" not in text


def test_filters_reach_the_scan(spark, data_dir):
    tl = read_table(spark, os.path.join(data_dir, "sf0.001"), "fleet_timeline")
    text = plan(tl.where("anomaly_score >= 0.5").select("asset_id"))
    assert "PushedFilters: [IsNotNull(anomaly_score), GreaterThanOrEqual(anomaly_score,0.5)]" in text
