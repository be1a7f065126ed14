"""Streams give the batch result, and a restart with the same checkpoint neither loses nor repeats input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from fleet_health.operators import triage as tri
from fleet_health.schemas import TELEMETRY_ROWS, TIMELINE
from fleet_health.sources import telemetry as tel
from fleet_health.sources.tables import read_table
from fleet_health.streaming import jobs
from frames import compare


@pytest.fixture()
def folders(tmp_path):
    src, out = tmp_path / "in", tmp_path / "out"
    src.mkdir()
    out.mkdir()
    return str(src), str(out)


def test_alert_coverage_stream_restarts(spark, data_dir, folders):
    src, out = folders
    full = read_table(spark, os.path.join(data_dir, "sf0.001"), "fleet_timeline")
    first, second = full.randomSplit([0.5, 0.5], seed=5)
    first.write.parquet(os.path.join(src, "part-a"))
    jobs.alert_coverage_stream(spark, src, out)
    second.write.parquet(os.path.join(src, "part-b"))
    again = jobs.alert_coverage_stream(spark, src, out)
    expected = tri.alert_coverage(full).join(full.groupBy("asset_id").agg(F.max("cycle_id").alias("last_cycle")), "asset_id")
    assert compare(again.toPandas(), expected.toPandas()) == []


def test_sample_ingest_stream_matches_batch(spark, data_dir, folders):
    src, out = folders
    rows = read_table(spark, os.path.join(data_dir, "sf0.001"), "telemetry_rows")
    a, b = rows.randomSplit([0.6, 0.4], seed=3)
    a.write.parquet(os.path.join(src, "a"))
    jobs.sample_ingest_stream(spark, src, out)
    b.write.parquet(os.path.join(src, "b"))
    got = jobs.sample_ingest_stream(spark, src, out)
    batch = tel.ingest_csv(rows).groupBy(F.col("source_member").alias("source_file")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("cycle_start_time").alias("cycles"),
        F.count_if(F.col("cycle_start_time").isNull()).alias("null_start_rows"))
    assert compare(got.toPandas(), batch.toPandas()) == []


def test_schemas_are_declared():
    assert TELEMETRY_ROWS.fieldNames()[0] == "source_file" and TIMELINE.fieldNames()[0] == "asset_id"


@pytest.mark.parametrize("parts", [1, 4])
def test_folder_streams_read_tables_of_one_or_many_files(spark, data_dir, tmp_path, parts):
    small = os.path.join(data_dir, "sf0.001")
    for name in ("fleet_timeline", "telemetry_rows"):
        read_table(spark, small, name).repartition(parts).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.stream_alert_coverage, jobs.stream_sample_ingest, jobs.stream_cycle_incidents):
        found, expected = job(spark, str(tmp_path)).toPandas(), job(spark, small).toPandas()
        assert len(expected) and compare(found, expected) == []


def test_late_lines_clear_the_only_incident(spark, folders):
    src, out = folders

    def lines(temperatures):
        return spark.createDataFrame(
            [("s/r/u.csv", f"2025-02-{day:02d} 00:00:00", str(86400 * day + at), "-1", "8", str(t), "3.9", "1", None, None, None)
             for day, at, t in temperatures], TELEMETRY_ROWS)

    # The last cycle is warmer than all before it, until late lines show that those were as warm.
    known = lines([(day, at, 20 + day % 2) for day in range(1, 12) for at in (0, 60)] + [(12, 0, 39), (12, 60, 39)])
    late = lines([(day, 120, 39) for day in range(1, 12)])
    known.write.parquet(os.path.join(src, "a"))
    assert [r.window_id for r in jobs.cycle_incident_stream(spark, src, out).collect()] == ["u-12-1"]
    late.write.parquet(os.path.join(src, "b"))
    assert jobs.cycle_incident_stream(spark, src, out).collect() == []


def test_buckets_are_rewritten_once_for_many_batches_and_after_a_stop(spark, data_dir, folders, monkeypatch):
    src, out = folders
    rows = read_table(spark, os.path.join(data_dir, "sf0.001"), "telemetry_rows")
    rows.repartition(5).write.parquet(os.path.join(src, "a"))
    expected = jobs.sample_ingest_stream(spark, src, os.path.join(out, "whole")).toPandas()
    written, replace = [], jobs.replace_buckets

    def stopped(*args):
        raise RuntimeError("stopped before the tables were written")

    monkeypatch.setattr(jobs, "replace_buckets", stopped)
    with pytest.raises(RuntimeError, match="stopped before"):
        jobs.sample_ingest_stream(spark, src, os.path.join(out, "parts"), files_per_batch=1)
    monkeypatch.setattr(jobs, "replace_buckets", lambda *args: (written.append(args[2]), replace(*args)))
    for _ in range(2):  # the second run finds nothing new
        found = jobs.sample_ingest_stream(spark, src, os.path.join(out, "parts"), files_per_batch=1)
        assert len(expected) and compare(found.toPandas(), expected) == []
    assert len(os.listdir(os.path.join(out, "parts", "_landing"))) == 5 and len(written) == 1


def test_streams_over_a_table_without_lines(spark, tmp_path):
    spark.createDataFrame([], TELEMETRY_ROWS).write.parquet(str(tmp_path / "telemetry_rows.parquet"))
    for job in (jobs.stream_sample_ingest, jobs.stream_cycle_incidents):
        assert job(spark, str(tmp_path)).collect() == []
