"""Jobs that look ahead: survival, replacement dates, drift of the model features, and discharge curves."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleet_health.operators import outlook
from fleet_health.operators.curves import discharge_curves as curves
from fleet_health.plans.detection import csv_samples, write_table
from fleet_health.plans.training import model_free_timeline_frame
from fleet_health.session import work_folder
from fleet_health.sources.tables import read_table


def fleet_survival(spark: SparkSession, folder: str) -> DataFrame:
    """What share of each group's batteries still works after a number of cycles."""
    return outlook.fleet_survival(read_table(spark, folder, "cycle_stats").dropDuplicates())


def replacement_plan(spark: SparkSession, folder: str) -> DataFrame:
    """When each battery is due for replacement; the orders this means per group and month are written beside it."""
    cycles = read_table(spark, folder, "cycle_stats").dropDuplicates()
    out = work_folder(spark, "replacement-plan")
    plan = write_table(outlook.replacement_plan(cycles, model_free_timeline_frame(spark, folder)), os.path.join(out, "replacements"))
    write_table(outlook.order_plan(plan), os.path.join(out, "orders"))
    return plan


def feature_drift(spark: SparkSession, folder: str, days: int = 60) -> DataFrame:
    """How far each model feature of the newest cycles has moved from what the models learned from."""
    cycles, incidents = (read_table(spark, folder, name).dropDuplicates() for name in ("cycle_stats", "incident_log"))
    return outlook.feature_drift(cycles, incidents, days)


def discharge_curves(spark: SparkSession, folder: str) -> DataFrame:
    """The voltage of every discharge at even steps of charge drawn."""
    return curves(csv_samples(spark, folder))
