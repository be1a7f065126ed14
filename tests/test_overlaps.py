"""Counts of touching spans equal a comparison of every pair, on made-up spans."""

from __future__ import annotations

import datetime as dt
import random

from fleet_health.operators.overlaps import touching_assets


def test_every_asset_that_touches_counts_once_and_never_the_own(spark):
    rng = random.Random(5)
    midnight = dt.datetime(2024, 2, 29)

    def span():
        # Whole hours, so that many spans only share an end; some last over several days.
        start = midnight + dt.timedelta(hours=rng.randint(-30, 60))
        return start, start + dt.timedelta(hours=rng.choice([0, 1, 2, 5, 24, 70]))

    spans = [(rng.choice("gh"), rng.choice("xy"), rng.choice("ABCDEFGH"), *span()) for _ in range(150)]
    spans += [("g", "x", "A", midnight - dt.timedelta(microseconds=1), midnight)] * 2
    asked = [(rng.choice("ghk"), rng.choice("xy"), rng.choice("ABCDEFGHI"), *span(), str(i)) for i in range(200)]
    asked.append(("g", "x", "B", midnight - dt.timedelta(microseconds=1), midnight, "200"))
    columns = "asset_group string, among string, asset_id string, start timestamp_ntz, end timestamp_ntz"
    found = touching_assets(spark.createDataFrame(spans, columns), spark.createDataFrame(asked, columns + ", window_id string"))
    got = {r["window_id"]: r["n"] for r in found.groupBy("window_id").agg({"assets": "sum"}).toDF("window_id", "n").collect()}
    expected = {
        name: len({a for g, k, a, s, e in spans if (g, k) == (group, among) and a != own and s <= end and start <= e})
        for group, among, own, start, end, name in asked
    }
    assert got == expected


def test_spans_that_run_at_once_are_not_paired(spark):
    start = dt.datetime(2024, 3, 1, 8)
    columns = "asset_group string, among string, asset_id string, start timestamp_ntz, end timestamp_ntz"
    spans = spark.createDataFrame([("g", "x", str(i), start, start + dt.timedelta(hours=1)) for i in range(2000)], columns)
    found = touching_assets(spans, spans.withColumn("window_id", spans["asset_id"]))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r)[1:] for r in found.collect()} == {("x", 1999)} and found.count() == 2000
