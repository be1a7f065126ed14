"""A history cut into many segments gives what one window over it gives."""

from __future__ import annotations

import random

import pytest

from builders import timeline
from fleet_health.operators import degradation as deg
from fleet_health.operators import segments
from fleet_health.operators import triage as tri


@pytest.fixture(scope="module")
def history(spark):
    draw = random.Random(2)
    rows = []
    for asset, start in (("a", 1), ("b", 40), ("c", 7)):
        cycle = start
        for i in range(60 if asset != "c" else 1):
            capacity = draw.choice([None, 0.0, 2.1 - i / 50, 2.1 - i / 50, 2.1 - i / 50])
            rows.append({
                "asset_id": asset, "cycle_id": cycle, "capacity_ah": capacity, "internal_resistance_ohm": 0.05 + i / 900, "anomaly_score": i / 60,
                "predicted_alert": False, "actual_alert": False, "actual_rul_cycles": 1, "status": None, "health_index_pct": draw.choice([None, 80.0]),
            })
            cycle += draw.choice([1, 1, 2, 9])
    return timeline(spark, rows).checkpoint()


def replayed(frame):
    cursors = frame.sparkSession.createDataFrame([(a, c) for a in "abcd" for c in range(0, 200, 3)], "asset_id string, cursor_cycle long")
    return tri.replay_asof(frame, cursors)


JOBS = {
    "remaining life": deg.fade_rate_rul, "labels": lambda f: deg.rul_labels(f.drop("actual_rul_cycles")), "health": deg.health_index,
    "conformed": tri.conform_timeline, "replay": replayed, "score": tri.health_score,
}


@pytest.mark.parametrize("job", JOBS)
def test_segments_change_nothing(history, monkeypatch, job):
    rows = lambda: sorted(map(str, JOBS[job](history).collect()))
    whole = rows()
    assert len(whole) > 2
    monkeypatch.setattr(segments, "SEGMENT_CYCLES", 4)
    assert rows() == whole
