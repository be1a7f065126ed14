"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_health.llm.storage import stored


def _to_lowest(links: DataFrame) -> DataFrame:
    """Each node's lowest neighbour among links (node, other)."""
    return stored(links.groupBy("node").agg(F.min("other").alias("low")), "component-lowest")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the lowest node of its component: rows (node, root).

    ``links`` has the columns ``a`` and ``b``.  Alternating steps hang each node's larger, then its smaller
    neighbours under its lowest one, until every component is a star; the number of rounds grows with the
    logarithm of the longest path.
    """
    high, low = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    stars = stored(links.where("a <> b").select(high, low).distinct(), "component-links")
    state = None
    while True:
        marks = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if marks == state or marks[0] == 0:
            return stars.select("node", F.col("other").alias("root")).unionByName(
                stars.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
            )
        state = marks
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = both.where("other > node").join(_to_lowest(both), "node")
        larger = stored(larger.select(F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct(), "component-larger")
        lowest = _to_lowest(larger)
        smaller = larger.join(lowest, "node").where("other <> low").select(F.col("other").alias("node"), F.col("low").alias("other"))
        stars = stored(smaller.unionByName(lowest.select("node", F.col("low").alias("other"))).distinct(), "component-links")
