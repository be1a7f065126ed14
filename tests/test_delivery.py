"""Loading folders of CSV files.  All readings are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from fleet_health.sources.steps import parse_step_date
from fleet_health.sources.telemetry import parse_start_time

HEADER = ("start_time,time,mode,voltage_charger,temperature_battery,voltage_load,current_load,"
          "temperature_mosfet,temperature_resistor,mission_type")


def deliver(folder, name: str, starts: list[str]) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [f"{start},{10 * i},-1,,25.0,7.5,2.0,30,31,1" for i, start in enumerate(starts)]
    path.write_text("\n".join([HEADER, *lines]) + "\n")


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_start_times_do_not_depend_on_the_session_zone(spark, zone):
    # New York's clocks skip the hour after two on this day.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(
            parse_start_time(F.lit("2025-03-09 02:30:00")), parse_step_date(F.lit("09-mar-2025 02:30:00")),
            parse_start_time(F.lit("2025-03-09")), parse_start_time(F.lit(None).cast("string")),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 2, 30), None, None)
