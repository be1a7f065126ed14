"""Heat load, weekly incidents and maintenance follow-up on small invented histories."""

from __future__ import annotations

import datetime as dt

from builders import cycles, incidents
from fleet_health.operators import history as his
from fleet_health.schemas import TELEMETRY_ROWS


def _lines(spark, rows):
    """Raw lines of (file, start time, time, temperature); all values are made up for the test."""
    filled = [{"source_file": f, "start_time": s, "time": t, "temperature_battery": c} for f, s, t, c in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in TELEMETRY_ROWS.fieldNames()) for r in filled], TELEMETRY_ROWS)


def test_temperature_exposure_holds_each_reading_until_the_next(spark):
    first, second = "2024-03-01 08:00:00", "2024-03-02 08:00:00"
    rows = [
        ("lab/b7.csv", first, "0", "29.5"), ("lab/b7.csv", first, "10", "31"), ("lab/b7.csv", first, "10", "25"),
        ("lab/b7.csv", first, "10", "31"), ("lab/b7.csv", first, "25", "400"), ("lab/b7.csv", first, "30", "-3"),
        ("lab/b7.csv", second, "100", "35"), ("lab/b7.csv", second, "104", "20"),
        ("lab/b7.csv", None, "7", "20"), ("lab/b7.csv", second, None, "70"),
    ]
    got = {r["band_c"]: (r["asset_id"], r["seconds"], r["cycles"]) for r in his.temperature_exposure(_lines(spark, rows)).collect()}
    assert got == {20: ("b7", 10.0, 2), 30: ("b7", 19.0, 2), None: ("b7", 5.0, 1), -10: ("b7", 0.0, 1)}


def test_incident_trend_keeps_quiet_weeks_and_counts_types_once(spark):
    monday, sunday = dt.datetime(2024, 3, 4), dt.datetime(2024, 3, 10, 23)
    run = cycles(spark, [
        {"asset_id": "A", "cycle_id": 1, "cycle_start_time": monday}, {"asset_id": "A", "cycle_id": 2, "cycle_start_time": sunday},
        {"asset_id": "A", "cycle_id": 2, "cycle_start_time": sunday}, {"asset_id": "A", "cycle_id": 3, "cycle_start_time": dt.datetime(2024, 3, 11)},
    ])
    logged = incidents(spark, [
        {"window_id": "w1", "asset_id": "A", "cycle_id": 2, "cycle_start_time": sunday, "incident_types": " Low_Voltage,low_voltage ,high_current"},
        {"window_id": "w2", "asset_id": "A", "cycle_id": 9, "cycle_start_time": None, "incident_types": "swelling"},
    ])
    got = {r["week_start"]: tuple(r)[2:] for r in his.incident_trend(run, logged).collect()}
    assert got == {
        dt.date(2024, 3, 4): (2, 1, 1, 0, 0, 1), dt.date(2024, 3, 11): (1, 0, 0, 0, 0, 0), None: (0, 1, 0, 0, 0, 0),
    }


def test_followup_is_the_next_note_on_the_asset(spark):
    end = dt.datetime(2024, 3, 10, 1, 30)
    logged = incidents(spark, [
        {"window_id": "same day", "asset_id": "A", "cycle_id": 1, "window_end_time": end},
        {"window_id": "later day", "asset_id": "A", "cycle_id": 2, "window_end_time": end + dt.timedelta(hours=5)},
        {"window_id": "unattended", "asset_id": "A", "cycle_id": 3, "window_end_time": end + dt.timedelta(days=9)},
        {"window_id": "no end", "asset_id": "A", "cycle_id": 4}, {"window_id": "no notes", "asset_id": "B", "cycle_id": 1, "window_end_time": end},
    ])
    notes = spark.createDataFrame(
        [(8, "A", end), (5, "A", end), (3, "A", end - dt.timedelta(hours=1)), (9, "A", end + dt.timedelta(days=2, minutes=30))],
        "note_id long, asset_id string, written_at timestamp_ntz",
    )
    got = {r["window_id"]: (r["note_id"], r["hours_to_note"]) for r in his.incident_followup(logged, notes).collect()}
    assert got == {
        "same day": (5, 0.0), "later day": (9, 43.5), "unattended": (None, None), "no end": (None, None), "no notes": (None, None),
    }
