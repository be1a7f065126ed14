"""Positions in a total order without one task holding every row.

``row_number()`` over a window with no partition moves the whole input into a
single task.  Here the rows are sorted with Spark's range-partitioned sort,
which spreads them over all tasks; each row's position is its index inside its
sorted partition plus the number of rows in earlier partitions.  The sorted
rows are checkpointed once (to the session's checkpoint folder, a shared file
system on a cluster) so the partition counts and the rows come from the same
materialized partitions, whatever is recomputed after a lost executor.  Only
one row per partition is combined to build the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health.session import ensure_checkpoint_dir


def with_position(frame: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must end with a key that is unique per row, so positions are
    deterministic.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    columns = frame.columns
    ordered = (
        frame.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted data: bounded by the partition count, not the data.
    return ordered.join(F.broadcast(offsets), "_part").select(
        *columns, (F.col("_offset") + F.col("_id") - F.col("_first") + F.lit(1)).cast("int").alias(name)
    )
