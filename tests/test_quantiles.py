"""Exact distributed quantiles agree with Spark's single-buffer ``percentile``."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fleet_health.operators.quantiles import exact_medians, exact_quantile, exact_quantiles

QS = [0.0, 0.1, 0.25, 0.5, 0.8, 0.85, 0.999, 1.0]


def _frame(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0  # a third of all rows share one value
        spread = rng.uniform(-1e6, 1e6) if i % 5 else rng.gauss(0.0, 1e-9)
        odd = None if i % 11 == 0 else (math.nan if i % 97 == 0 else spread)
        edge = -math.inf if i % 401 == 0 else (math.inf if i % 409 == 0 else float(i % 17))
        rows.append((0.25 if hot else spread, odd, edge, None, float(i)))
    return spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(8)


@pytest.mark.parametrize("bins,limit", [(4096, 50_000), (2, 3), (16, 40)])
def test_matches_spark_percentile(spark, bins, limit):
    frame = _frame(spark)
    requests = [(c, q) for c in "abce" for q in QS]
    got = exact_quantiles(frame, requests, bins=bins, collect_limit=limit)
    want = frame.agg(*[F.percentile(c, F.lit(q)).alias(f"{c}_{q}") for c, q in requests]).first()
    for (c, q), value in zip(requests, got):
        expected = want[f"{c}_{q}"]
        if isinstance(expected, float) and math.isnan(expected):
            assert math.isnan(value), (c, q)
        else:
            assert value == expected, (c, q, value, expected)


def test_all_null_and_empty(spark):
    frame = _frame(spark)
    assert exact_quantile(frame, "d", 0.5) is None
    assert exact_medians(frame.where(F.lit(False)), ["a", "e"]) == [None, None]


def test_single_value_and_two_values(spark):
    one = spark.createDataFrame([(5.0,), (None,)], "x double")
    assert exact_quantile(one, "x", 0.3) == 5.0
    two = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    assert exact_quantile(two, "x", 0.5, bins=2, collect_limit=1) == 2.0
