"""Groups of nearly equal texts, found from small sketches of their word runs.

A text's sketch holds the smallest hashes of its runs of four words.  Sketches of near copies agree in most of
them, so texts that share several neighbouring hashes are compared with one text of those that do, and
linked when the sketches say that about three quarters of their runs are the same.  The work grows with the
number of texts, not with the square of a group's size.  The share is an estimate: use ``ngram_join`` where
every link at an exact limit counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_health.llm.components import connected_components
from fleet_health.llm.storage import stored

SKETCH = 32
#: So many neighbouring hashes of a sketch make a key, and so many keys are tried.
KEY, KEYS = 3, 8
SIMILAR = 0.7


def _followed(hashes: str, by: int) -> Column:
    """Each element hashed together with the one ``by`` places on, if there is one."""
    return F.zip_with(hashes, F.slice(hashes, by + 1, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def _sketches(texts: DataFrame, key: str, text_col: str) -> DataFrame:
    words = F.split(F.lower(text_col), r"[\x20\x09-\x0D]+")
    runs = texts.select(key, F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    runs = runs.select(key, _followed("words", 1).alias("pairs")).select(key, _followed("pairs", 2).alias("runs"))
    sketch = F.slice(F.sort_array(F.array_distinct("runs")), 1, SKETCH)
    return runs.select(key, sketch.alias("sketch")).groupBy(key).agg(F.first("sketch").alias("sketch"))


def near_copies(texts: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The texts that have near copies: ``node`` (the text's key) and ``root`` (the least key of its group).

    Rows with equal keys must have equal texts, which are not null.
    """
    sketches = stored(_sketches(texts, key, text_col).withColumnRenamed(key, "node"), "text-sketches")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.lit(KEYS), F.size("sketch") - KEY + 1)))
    keys = F.transform(starts, lambda at: F.xxhash64(F.slice("sketch", at, KEY)))
    entries = stored(sketches.select("node", F.explode(keys).alias("part")), "sketch-parts")
    centres = entries.groupBy("part").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre <> last")
    pairs = entries.join(centres, "part").where("node <> centre").select("node", "centre").distinct()
    pairs = stored(pairs, "sketch-pairs")
    others = sketches.select(F.col("node").alias("centre"), F.col("sketch").alias("other"))
    both = pairs.join(sketches, "node").join(others, "centre")
    least = F.slice(F.sort_array(F.array_union("sketch", "other")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch", "other"), least))
    return connected_components(both.where(shared >= SIMILAR * F.size(least)).select(F.col("node").alias("a"), F.col("centre").alias("b")))
