"""How many assets have a span of time that touches another span, counted without pairing spans.

Each asset's spans are cut so that they no longer overlap.  An asset then touches the span from ``s`` to ``e``
if one of its pieces holds ``s``, or else if a piece that is its first one since ``s`` starts by ``e``.  Both are
counts over sorted times, so the work follows the number of spans, however many of them run at the same time.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The counts run in Python workers; pickling this module by value ships it with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAY = 86_400_000_000
NEVER = np.iinfo(np.int64).min
EPOCH = dt.datetime(1970, 1, 1)


def count_below(values: np.ndarray, low: np.ndarray, high: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each query, how many of ``values[low:high]`` are less than its bound.

    The values' ranks are split bit by bit, highest first; each range follows its bound's bits.
    """
    order = np.argsort(values, kind="stable")
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.arange(len(values))
    limits = np.searchsorted(values[order], bounds)
    found = np.zeros(len(bounds), np.int64)
    for bit in reversed(range(len(values).bit_length())):
        is_one = (ranks >> bit) & 1 == 1
        zeros = np.concatenate([[0], np.cumsum(~is_one)])
        above = (limits >> bit) & 1 == 1
        found += np.where(above, zeros[high] - zeros[low], 0)
        low = np.where(above, zeros[-1] + low - zeros[low], zeros[low])
        high = np.where(above, zeros[-1] + high - zeros[high], zeros[high])
        ranks = np.concatenate([ranks[~is_one], ranks[is_one]])
    return found


def _count_day(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One day of one group: other assets touched at the start of each asked span, or later on this day."""
    pieces, asked = rows[~rows["is_asked"]], rows[rows["is_asked"]]
    midnight = (key[1] - EPOCH.date()).days * DAY
    sets = pd.factorize(pd.concat([pieces["among"], asked["among"]]))[0].astype(np.int64)

    def place(sets: np.ndarray, times: pd.Series) -> np.ndarray:
        """Position by set, then time; all times before the day share one place."""
        return sets * (2 * DAY) + np.clip(times.to_numpy(np.int64) - midnight, -1, DAY) + 1

    starts, ends = place(sets[: len(pieces)], pieces["start"]), place(sets[: len(pieces)], pieces["end"])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.sort(ends)
    earlier = pieces["earlier"].to_numpy(np.int64)[order]
    since, until = place(sets[len(pieces):], asked["start"]), place(sets[len(pieces):], asked["end"])
    started = np.searchsorted(starts, since, side="right")
    later = count_below(earlier, started, np.searchsorted(starts, until, side="right"), asked["start"].to_numpy(np.int64))
    running = np.where(asked["start"] >= midnight, started - np.searchsorted(ends, since), 0)
    return asked[["window_id", "among"]].assign(assets=later + running - asked["own"].to_numpy(np.int64))


def _micros(time: Column) -> Column:
    """Microseconds of a wall-clock time since 1970, whatever the session's time zone."""
    return ((time - F.lit(EPOCH).cast("timestamp_ntz")).cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")


def touching_assets(spans: DataFrame, asked: DataFrame) -> DataFrame:
    """For every asked span, how many other assets of its group have a span that touches it.

    ``spans`` and ``asked`` hold ``asset_group``, ``among``, ``asset_id``, ``start`` and ``end``, with no start after
    its end; only spans with the same ``among`` are counted together.  Returns ``window_id`` and ``among`` of each
    asked span with ``assets``.  A span that lasts over several days gives a row for each, to be summed.
    """
    both = spans.select(
        "asset_group", "among", "asset_id", F.col("start").alias("at"), "start", "end", F.col("end").alias("span_end")
    ).unionByName(
        asked.select("asset_group", "among", "asset_id", F.col("end").alias("at"), "start", "end", "window_id"),
        allowMissingColumns=True,
    )
    in_order = Window.partitionBy("asset_group", "among", "asset_id").orderBy("at")
    both = both.select(
        "*",
        F.max("span_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.max("span_end").over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("reached"),
    )
    is_asked = F.col("span_end").isNull()
    after_earlier = F.greatest("start", F.col("earlier") + F.make_dt_interval(secs=F.lit("0.000001").cast("decimal(18,6)")))
    cut = both.where(is_asked | F.col("earlier").isNull() | (F.col("earlier") < F.col("end"))).withColumn(
        "start", F.when(is_asked, F.col("start")).otherwise(after_earlier)
    )
    by_day = cut.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))))
    # The asked span's own asset is taken off once, on the first day.
    own = is_asked & F.coalesce(F.col("reached") >= F.col("start"), F.lit(False)) & (F.col("day") == F.to_date("start"))
    return by_day.select(
        "asset_group", "day", "among", "window_id", is_asked.alias("is_asked"), own.cast("int").alias("own"),
        _micros(F.col("start")).alias("start"), _micros(F.col("end")).alias("end"),
        F.coalesce(_micros(F.col("earlier")), F.lit(int(NEVER))).alias("earlier"),
    ).groupBy("asset_group", "day").applyInPandas(_count_day, "window_id string, among string, assets long")
