"""Small hand-built tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import DoubleType

from fleet_health.schemas import CYCLE_STATS, INCIDENTS, TIMELINE

_CYCLE_DEFAULTS = {
    "dataset_code": "alt_fleet", "asset_group": "g", "cycle_kind": "start_time_cycle",
    "cycle_start_time": dt.datetime(2025, 1, 1), "step_comment": "regular mission", "sample_count": 10,
    "duration_s": 100.0, "voltage_min_v": 3.8, "voltage_max_v": 8.0, "voltage_mean_v": 5.0,
    "temperature_max_c": 30.0, "temperature_mean_c": 25.0, "current_abs_max_a": 2.0, "throughput_ah": 2.0,
    "net_current_ah": 0.0, "discharge_capacity_proxy_ah": 2.0, "charge_sample_count": 3,
    "discharge_sample_count": 4, "rest_sample_count": 3, "incident_sample_count": 0, "is_reference_cycle": False,
    "internal_resistance_ohm": 0.05,
}


def _typed(schema, row: dict) -> tuple:
    out = []
    for f in schema.fields:
        value = row.get(f.name)
        if isinstance(f.dataType, DoubleType) and isinstance(value, int) and not isinstance(value, bool):
            value = float(value)
        out.append(value)
    return tuple(out)


def cycles(spark, rows: list[dict]):
    """Cycle stats rows; each dict needs asset_id and cycle_id and may override any default."""
    return spark.createDataFrame([_typed(CYCLE_STATS, {**_CYCLE_DEFAULTS, **r}) for r in rows], CYCLE_STATS)


def timeline(spark, rows: list[dict]):
    return spark.createDataFrame([_typed(TIMELINE, r) for r in rows], TIMELINE)


def incidents(spark, rows: list[dict]):
    return spark.createDataFrame([_typed(INCIDENTS, r) for r in rows], INCIDENTS)
