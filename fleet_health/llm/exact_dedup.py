"""Exact duplicate texts by progressive refinement: length, then a prefix, then the whole text.

Each step only looks closer at rows that still share a group with another row.  The keys that
survive a step are passed on as a fixed-size bitmap, so no text is ever shuffled; a chance hit in
the bitmap costs one needless hash and never a wrong group, because groups are formed on the
SHA-256 of the whole normalised text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_health.llm.membership import key_bitmap, with_possible_match
from fleet_health.llm.storage import stored


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _repeated(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().where("count > 1")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 256, digest_all: bool = False
) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A to Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``.  The digest is null for rows that were told apart by length or prefix,
    unless ``digest_all`` asks for every row's digest.

    A null text counts as an empty one.  Rows that repeat an id together with its text count as several
    members and are kept or dropped together.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    rows = rows.withColumn("length_key", F.octet_length("body"))
    lengths = stored(key_bitmap(_repeated(rows, "length_key"), "length_key"), "dedup-lengths")
    rows = with_possible_match(rows, F.col("length_key"), lengths, "same_length")

    prefix = F.xxhash64("length_key", ascii_lower(F.substring("body", 1, prefix_chars)))
    rows = rows.withColumn("prefix_key", F.when(F.col("same_length"), prefix))
    prefixes = stored(key_bitmap(_repeated(rows.where("same_length"), "prefix_key"), "prefix_key"), "dedup-prefixes")
    rows = with_possible_match(rows, F.col("prefix_key"), prefixes, "same_prefix")

    digest = F.sha2(ascii_lower(F.col("body")), 256)
    hashed = rows.select(
        "doc_id",
        (F.col("same_length") & F.col("same_prefix")).alias("candidate"),
        (digest if digest_all else F.when(F.col("same_length") & F.col("same_prefix"), digest)).alias("text_sha256"),
    )
    hashed = stored(hashed, "dedup-digests")
    groups = stored(
        hashed.where("candidate").groupBy("text_sha256")
        .agg(F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("members"))
        .where("members > 1"),
        "dedup-groups",
    )
    keep = F.coalesce("last_id", "doc_id")
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
