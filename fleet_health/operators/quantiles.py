"""Exact quantiles of very large columns without one task holding every value.

Spark's exact ``percentile`` and ``median`` aggregates merge a map of every
distinct value into one buffer at the final step, so their memory grows with
the data.  Here the rank that a quantile needs is found by narrowing:

1. one aggregate gives each column's non-NULL count, NaN and infinity counts
   and finite minimum and maximum;
2. each pass splits the current value range of every open target into
   ``bins`` equal buckets and counts (with minimum and maximum) per bucket.
   This is a grouped aggregate with partial aggregation, so at most
   ``targets x bins`` rows leave each task;
3. the bucket that holds the target rank becomes the next range, bounded by
   the actual smallest and largest values in it.  Once a range holds at most
   ``collect_limit`` values (or a single value), those values are fetched and
   the rank is read off directly.

The driver only ever receives bounded tables.  Bucket membership is monotone
in the value, so every bucket is a contiguous run of the sorted column and
each pass strictly shrinks the candidate set.

The interpolation matches Spark's ``percentile``: with ``n`` values sorted
ascending and ``p = q * (n - 1)``, the result is
``(ceil(p) - p) * v[floor(p)] + (p - floor(p)) * v[ceil(p)]``.  NaN sorts
after every number, as in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BINS = 1024
DEFAULT_COLLECT_LIMIT = 50_000


@dataclass
class _Target:
    column: int
    rank: int  # 0-based rank among the column's finite values
    low: float
    high: float
    below: int  # finite values smaller than ``low``
    count: int  # finite values in [low, high]
    value: float | None = None


def _finite(v: Column) -> Column:
    return ~F.isnan(v) & (F.abs(v) != F.lit(math.inf))


def _bucket(v: Column, low: float, high: float, bins: int) -> Column:
    # Halving both sides keeps the span finite for the widest double ranges.
    span = high / 2.0 - low / 2.0
    scaled = (v / F.lit(2.0) - F.lit(low / 2.0)) / F.lit(span) * F.lit(float(bins))
    return F.least(F.floor(scaled), F.lit(bins - 1)).cast("int")


def exact_quantiles(
    frame: DataFrame,
    requests: Sequence[tuple[str, float]],
    bins: int = DEFAULT_BINS,
    collect_limit: int = DEFAULT_COLLECT_LIMIT,
) -> list[float | None]:
    """Exact quantile of the non-NULL values for each ``(column, q)``; None for an all-NULL column."""
    if not requests:
        return []
    names = list(dict.fromkeys(c for c, _ in requests))
    typed = frame.select(*[F.col(c).cast("double").alias(f"_q{i}") for i, c in enumerate(names)])
    values = [F.col(f"_q{i}") for i in range(len(names))]

    stats = typed.agg(
        *[
            agg
            for i, v in enumerate(values)
            for agg in (
                F.count(v).alias(f"n{i}"),
                F.count_if(F.isnan(v)).alias(f"nan{i}"),
                F.count_if(v == F.lit(-math.inf)).alias(f"lo{i}"),
                F.count_if(v == F.lit(math.inf)).alias(f"hi{i}"),
                F.min(F.when(_finite(v), v)).alias(f"min{i}"),
                F.max(F.when(_finite(v), v)).alias(f"max{i}"),
            )
        ]
    ).first()

    targets: dict[tuple[int, int], _Target] = {}
    plans: list[tuple[int, list[tuple[int, float]]] | None] = []
    for column, q in requests:
        i = names.index(column)
        n = int(stats[f"n{i}"])
        if n == 0:
            plans.append(None)
            continue
        position = q * (n - 1)
        lower, higher = math.floor(position), math.ceil(position)
        plans.append((i, [(lower, float(higher) - position), (higher, position - float(lower))]))
        neg_inf, finite = int(stats[f"lo{i}"]), n - int(stats[f"nan{i}"]) - int(stats[f"lo{i}"]) - int(stats[f"hi{i}"])
        for rank in {lower, higher}:
            k = rank - neg_inf
            if 0 <= k < finite and (i, k) not in targets:
                low, high = float(stats[f"min{i}"]), float(stats[f"max{i}"])
                targets[(i, k)] = _Target(i, k, low, high, 0, finite, low if low == high else None)

    _narrow(typed, values, targets, bins, collect_limit)

    out: list[float | None] = []
    for plan in plans:
        if plan is None:
            out.append(None)
            continue
        i, parts = plan
        picked = [(_value_at(stats, i, rank, targets), weight) for rank, weight in parts]
        if parts[0][0] == parts[1][0] or picked[0][0] == picked[1][0]:
            out.append(picked[0][0])
        else:
            out.append(picked[0][1] * picked[0][0] + picked[1][1] * picked[1][0])
    return out


def exact_quantile(frame: DataFrame, column: str, q: float, **kwargs) -> float | None:
    return exact_quantiles(frame, [(column, q)], **kwargs)[0]


def exact_medians(frame: DataFrame, columns: Sequence[str], **kwargs) -> list[float | None]:
    return exact_quantiles(frame, [(c, 0.5) for c in columns], **kwargs)


def _value_at(stats, i: int, rank: int, targets: dict[tuple[int, int], _Target]) -> float:
    neg_inf, pos_inf, nan = int(stats[f"lo{i}"]), int(stats[f"hi{i}"]), int(stats[f"nan{i}"])
    finite = int(stats[f"n{i}"]) - nan - neg_inf - pos_inf
    if rank < neg_inf:
        return -math.inf
    if rank < neg_inf + finite:
        return targets[(i, rank - neg_inf)].value
    if rank < neg_inf + finite + pos_inf:
        return math.inf
    return math.nan


def _narrow(typed: DataFrame, values: list[Column], targets: dict, bins: int, collect_limit: int) -> None:
    open_targets = [t for t in targets.values() if t.value is None]
    while open_targets:
        small = [t for t in open_targets if t.count <= collect_limit]
        large = [t for t in open_targets if t.count > collect_limit]
        if small:
            _read_off(typed, values, small)
        if not large:
            return
        entries = [
            F.when(
                values[t.column].between(F.lit(t.low), F.lit(t.high)),
                F.struct(F.lit(j).alias("t"), _bucket(values[t.column], t.low, t.high, bins).alias("b"),
                         values[t.column].alias("v")),
            )
            for j, t in enumerate(large)
        ]
        hist = (
            typed.select(F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
            .groupBy("t", "b")
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
            .toArrow()
            .to_pylist()
        )
        per_target: dict[int, list] = {}
        for row in hist:
            per_target.setdefault(row["t"], []).append(row)
        for j, t in enumerate(large):
            seen = t.below
            for row in sorted(per_target.get(j, []), key=lambda r: r["b"]):
                if seen + row["n"] > t.rank:
                    t.low, t.high, t.below, t.count = float(row["lo"]), float(row["hi"]), seen, int(row["n"])
                    if t.low == t.high:
                        t.value = t.low
                    break
                seen += row["n"]
        open_targets = [t for t in large if t.value is None]


def _read_off(typed: DataFrame, values: list[Column], small: list[_Target]) -> None:
    """Fetch the (bounded) values of each distinct target range through Arrow and pick the ranks."""
    ranges = list(dict.fromkeys((t.column, t.low, t.high) for t in small))
    entries = [
        F.when(values[c].between(F.lit(low), F.lit(high)), F.struct(F.lit(j).alias("t"), values[c].alias("v")))
        for j, (c, low, high) in enumerate(ranges)
    ]
    table = typed.select(F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull()))).toArrow()
    ids = table.column("t").to_numpy()
    found = table.column("v").to_numpy()
    order = np.lexsort((found, ids))
    ids, found = ids[order], found[order]
    starts = np.searchsorted(ids, np.arange(len(ranges)))
    for t in small:
        j = ranges.index((t.column, t.low, t.high))
        t.value = float(found[starts[j] + t.rank - t.below])
