"""Small document tables for the corpus tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string, score string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows (id, text[, lang[, source]]) as a document table whose extra columns clash with result names."""
    filled = [(*row, *[None] * (4 - len(row)), 0, -1, "x", "y") for row in rows]
    return spark.createDataFrame(filled, SCHEMA)


def prose(seed: int, n: int) -> list[str]:
    """``n`` made-up words that other seeds do not share."""
    return [f"w{seed}x{i * 7919 % 100003}" for i in range(n)]


#: Texts that every operator must take: null, empty, blank, one word, and a very long word.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "word"), (5, "x" * 100_000)]
