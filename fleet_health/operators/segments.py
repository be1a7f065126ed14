"""Sequences per asset that several tasks can work on, however long one asset's history is.

A history is cut into segments of cycles.  What a window looks back or ahead for is lent to the segment by its
neighbours: a few rows each.  Values that belong to the whole asset come from aggregates with one row per asset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_CYCLES = 100_000


def segment_of(cycle: str) -> Column:
    return F.floor(F.col(cycle) / SEGMENT_CYCLES)


def in_segments(frame: DataFrame, keys: list[str], lent: list[str], before: int = 0, after: int = 0) -> DataFrame:
    """``frame`` with ``_segment``, plus rows marked ``_borrowed`` from the segments around.

    Each segment gets the ``before`` last rows ahead of it and the ``after`` first rows behind it, with only the
    ``lent`` columns filled.  Drop the borrowed rows when the window has been evaluated (``own_rows``).
    """
    rows = frame.withColumns({"_segment": segment_of("cycle_id"), "_borrowed": F.lit(False)})
    out = rows
    for n, earlier in ((before, True), (after, False)):
        if n:
            out = out.unionByName(_borrowed(rows, keys, lent, n, earlier), allowMissingColumns=True)
    return out


def _borrowed(rows: DataFrame, keys: list[str], lent: list[str], n: int, earlier: bool) -> DataFrame:
    edge_first = F.desc("cycle_id") if earlier else F.asc("cycle_id")
    # Spark keeps only the first n rows of each group before it shuffles for this filter.
    nth = F.row_number().over(Window.partitionBy(*keys, "_segment").orderBy(edge_first))
    edge = rows.select(*keys, "_segment", "cycle_id", *lent, nth.alias("_nth")).where(F.col("_nth") <= n)
    edges = edge.groupBy(*keys, "_segment").agg(F.sort_array(F.collect_list(F.struct("cycle_id", *lent))).alias("_edge"))
    # Every segment has a row, so n segments are enough to find n rows.
    around = Window.partitionBy(*keys).orderBy("_segment").rowsBetween(*((-n, -1) if earlier else (1, n)))
    near = edges.select(*keys, "_segment", F.flatten(F.collect_list("_edge").over(around)).alias("_near"))
    first = F.greatest(F.size("_near") - n + 1, F.lit(1)) if earlier else F.lit(1)
    taken = near.select(*keys, "_segment", F.inline(F.slice("_near", first, F.lit(n))))
    return taken.withColumn("_borrowed", F.lit(True))


def segment_order(keys: list[str]) -> Window:
    return Window.partitionBy(*keys, "_segment").orderBy("cycle_id")


def own_rows(frame: DataFrame) -> DataFrame:
    return frame.where(~F.col("_borrowed")).drop("_segment", "_borrowed")


def of_first_rows(frame: DataFrame, keys: list[str], n: int, where: Column, **values: Column) -> DataFrame:
    """Aggregates over the first ``n`` rows of every asset that meet a condition: one row per asset."""
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("cycle_id"))
    first = frame.where(where).withColumn("_nth", nth).where(F.col("_nth") <= n)
    return first.groupBy(*keys).agg(*[value.alias(name) for name, value in values.items()])
