"""Jobs over the fleet's history: heat load, weekly incidents, maintenance after incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleet_health.operators import history as his
from fleet_health.sources.tables import read_table


def temperature_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How long each battery has spent in each temperature band, from raw readings."""
    return his.temperature_exposure(read_table(spark, folder, "telemetry_rows"))


def incident_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset and week, incidents by type beside the cycles run."""
    return his.incident_trend(read_table(spark, folder, "cycle_stats"), read_table(spark, folder, "incident_log"))


def incident_followup(spark: SparkSession, folder: str) -> DataFrame:
    """For every incident, the first maintenance note afterwards and how long it took."""
    return his.incident_followup(
        read_table(spark, folder, "incident_log"), read_table(spark, folder, "maintenance_notes")
    )


def shared_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """For every incident, how many other batteries of its group had one at the same time."""
    return his.shared_incidents(
        read_table(spark, folder, "cycle_stats").dropDuplicates(), read_table(spark, folder, "incident_log").dropDuplicates()
    )
