"""Distributed positions equal a single ordered window's row numbers."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleet_health.operators.ranking import with_position


def test_positions_match_one_window(spark):
    # Many ties in the score, NULL scores, and a third of rows on one score value.
    rows = [(f"a{i:05d}", None if i % 13 == 0 else (5.0 if i % 3 == 0 else float(i % 41))) for i in range(5000)]
    frame = spark.createDataFrame(rows, "asset_id string, score double").repartition(16)
    order = [F.col("score").desc_nulls_last(), F.col("asset_id").asc()]
    got = {r["asset_id"]: r["position"] for r in with_position(frame, order).collect()}
    want = {r["asset_id"]: r["p"] for r in frame.select("asset_id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 5001))


def test_empty_and_single(spark):
    empty = spark.createDataFrame([], "asset_id string")
    assert with_position(empty, [F.col("asset_id")]).count() == 0
    one = spark.createDataFrame([("x",)], "asset_id string")
    assert [r["position"] for r in with_position(one, [F.col("asset_id")]).collect()] == [1]
