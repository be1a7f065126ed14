"""Survival, replacement dates, feature drift and discharge curves on small invented histories."""

from __future__ import annotations

import datetime as dt

import numpy as np

from builders import cycles, incidents, timeline
from fleet_health.operators import outlook
from fleet_health.operators.curves import discharge_curves
from fleet_health.schemas import MODEL_FEATURES, SAMPLES


def test_survival_counts_batteries_that_left_unfailed(spark):
    def asset(name, capacities):
        return [{"asset_id": name, "cycle_id": i, "discharge_capacity_proxy_ah": c} for i, c in enumerate(capacities, 1)]

    good, bad = 2.0, 1.0
    rows = [
        *asset("fails at 6", [good] * 5 + [bad, bad, good]), *asset("leaves at 6", [good] * 6),
        *asset("one bad cycle", [good] * 5 + [bad, good]), *asset("fails at 8", [good] * 7 + [bad, bad]),
    ]
    found = sorted(tuple(r) for r in outlook.fleet_survival(cycles(spark, rows)).collect())
    assert found == [("g", 6, 4, 1, 1, 0.75), ("g", 7, 2, 0, 1, 0.75), ("g", 8, 1, 1, 0, 0.0)]


def test_replacement_dates_follow_pace_and_remaining_life(spark):
    start = dt.datetime(2024, 2, 27, 18)
    rows = [{"asset_id": "A", "cycle_id": i, "cycle_start_time": start + dt.timedelta(hours=12 * i)} for i in range(3)]
    rows += [{"asset_id": "A", "cycle_id": 3, "cycle_start_time": None, "asset_group": "h"}, {"asset_id": "once", "cycle_id": 1, "cycle_start_time": start}]
    rows += [{"asset_id": "never", "cycle_id": i, "cycle_start_time": start + dt.timedelta(days=i)} for i in range(2)]
    life = {("A", 2): 99.0, ("A", 3): 2.5, ("once", 1): 4.0, ("never", 1): 1e12}
    rul = timeline(spark, [{"asset_id": a, "cycle_id": c, "predicted_rul_cycles": r} for (a, c), r in life.items()])
    plan = outlook.replacement_plan(cycles(spark, rows), rul)
    found = {r["asset_id"]: (r["asset_group"], r["rul"], r["days_per_cycle"], r["due_date"]) for r in plan.collect()}
    assert found == {"A": ("h", 2.5, 0.5, dt.date(2024, 3, 1)), "once": ("g", 4.0, None, None), "never": ("g", 1e12, 1.0, None)}
    orders = {tuple(r) for r in outlook.order_plan(plan).collect()}
    assert orders == {("h", dt.date(2024, 3, 1), 1), ("g", None, 2)}


def test_drift_equals_comparing_the_distributions_value_by_value(spark):
    rng = np.random.default_rng(5)
    start = dt.datetime(2024, 1, 1)
    rows = [
        {"asset_id": "A", "cycle_id": i, "cycle_start_time": start + dt.timedelta(days=i), "duration_s": float(rng.integers(0, 40) + (i > 139) * 9),
         "temperature_max_c": None if i % 7 == 0 else float(rng.integers(0, 9)), "voltage_mean_v": None}
        for i in range(200)
    ]
    found = {r["feature"]: r for r in outlook.feature_drift(cycles(spark, rows), incidents(spark, [])).collect()}
    assert set(found) == set(MODEL_FEATURES)
    for feature in ("duration_s", "temperature_max_c"):
        known, new = ([r[feature] for r in part if r[feature] is not None] for part in (rows[:140], rows[140:]))
        apart = max(abs(np.mean(np.array(known) <= x) - np.mean(np.array(new) <= x)) for x in known + new)
        r = found[feature]
        assert (r["known_values"], r["new_values"]) == (len(known), len(new))
        assert (r["known_missing"], r["new_missing"]) == (140 - len(known), 60 - len(new))
        assert (r["known_median"], r["new_median"]) == (np.median(known), np.median(new)) and abs(r["distance"] - apart) < 1e-12
    assert tuple(found["voltage_mean_v"])[1:] == (0, 0, 140, 60, None, None, None)
    assert found["sample_count"]["distance"] == 0


def test_discharge_curve_is_linear_in_charge_between_readings(spark):
    def reading(time, voltage, current, **other):
        row = {"source_member": "b.csv", "cycle_id": 1, "step_type": "discharge", "sample_time_s": time, "voltage_load_v": voltage, "current_a": current} | other
        return tuple(row.get(name) for name in SAMPLES.fieldNames())

    rows = [
        reading(0.0, 8.0, -2.0), reading(900.0, 7.0, -2.0), reading(900.0, 7.0, -2.0), reading(1200.0, 30.0, -2.0),
        reading(1800.0, 5.0, -1.0), reading(1800.0, 5.0, -3.0), reading(0.0, 8.0, 0.0, cycle_id=2), reading(9.0, 8.0, 0.0, cycle_id=2),
        reading(5.0, 8.0, 1.0, cycle_id=0), reading(5.0, 8.0, 1.0, step_type="charge"),
    ]
    curve = sorted(tuple(r) for r in discharge_curves(spark.createDataFrame(rows, SAMPLES)).collect())
    assert [r[:3] for r in curve] == [("b.csv", 1, pct) for pct in range(0, 101, 5)] and {r[4] for r in curve} == {1.0}
    expected = np.interp(np.arange(21) / 20, [0, 0.5, 1], [8.0, 7.0, 5.0])
    assert np.allclose([r[3] for r in curve], expected)
