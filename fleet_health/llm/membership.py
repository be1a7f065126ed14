"""A fixed-size bitmap over hashed keys, for dropping rows before a costly step.

The bitmap never grows beyond ``2 ** 26`` bits (8 MB), whatever the number of keys, so it can
always be broadcast.  Two keys may share a bit: a row that passes *may* have a listed key, a row
that fails certainly has none.  Callers therefore always follow up with an exact comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def _bit_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS)) + 1


def key_bitmap(keys: DataFrame, key: str) -> DataFrame:
    """One row per 32,768 bits that has a bit set: at most ``BITS / 32768`` rows of 4 KB."""
    bit = keys.select(_bit_of(F.col(key)).alias("bit"))
    return bit.groupBy(F.bitmap_bucket_number("bit").alias("bitmap_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")
    )


def with_possible_match(df: DataFrame, key: Column, bitmap: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column that is false where ``key`` is certainly not among the bitmap's keys."""
    bit = _bit_of(key)
    position = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring(F.col("bitmap"), (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = df.withColumn("bitmap_part", F.bitmap_bucket_number(bit)).join(F.broadcast(bitmap), "bitmap_part", "left")
    hit = F.getbit(byte, (position % 8).cast("int")) == 1
    return joined.withColumn(flag, F.coalesce(hit, F.lit(False))).drop("bitmap_part", "bitmap")


def keep_possible_matches(df: DataFrame, key: Column, bitmap: DataFrame) -> DataFrame:
    """Only the rows whose key may be among the bitmap's keys."""
    return with_possible_match(df, key, bitmap, "bitmap_hit").where("bitmap_hit").drop("bitmap_hit")


def without_keys(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is not among the keys; null matches nothing.

    Rows that certainly have no listed key stay where they are; only the others are joined.
    """
    flagged = with_possible_match(df, F.col(column), key_bitmap(keys, key), "bitmap_hit")
    listed = keys.select(F.col(key).alias("listed_key")).distinct()
    checked = flagged.where("bitmap_hit").join(listed, F.col(column) == F.col("listed_key"), "left_anti")
    return flagged.where("not bitmap_hit").unionByName(checked).drop("bitmap_hit")
