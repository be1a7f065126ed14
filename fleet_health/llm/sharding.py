"""Shards of near equal size by histogram sort.

Documents are ordered by a 63-bit key: 40 bits of the text's hash, then 23 bits of the id's hash.
Equal texts are therefore neighbours, and even a group of copies that is larger than a shard can be
cut.  The bytes below candidate key boundaries are counted exactly over all partitions; where a
boundary would miss its target by more than the tolerance, only the key range around it is counted
again with finer candidates.  When every boundary is settled, the rows are exchanged once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleet_health.llm.storage import stored

KEY_BITS = 63
FIRST_BITS, NEXT_BITS = 16, 8


def _boundaries(keyed: DataFrame, pieces: int, tolerance: float) -> list[int]:
    """Keys that cut the rows into ``pieces`` runs of near equal bytes, ascending.

    The driver only sees byte counts per candidate range: at most 2 ** 16 in the first pass, and
    2 ** 8 for each unsettled boundary in later ones.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    if total == 0:
        return []
    targets = [total * i / pieces for i in range(1, pieces)]
    allowed = tolerance * total / pieces
    found: dict[int, int] = {}
    shift, bits = KEY_BITS, FIRST_BITS
    unsettled = {0: (0, list(range(len(targets))))}  # key range -> bytes below it, boundaries inside it
    while unsettled:
        finer = max(0, shift - bits)
        inside = keyed.where(F.shiftright("sort_key", shift).isin(list(unsettled)))
        counted = inside.groupBy(F.shiftright("sort_key", finer).alias("cell")).agg(
            F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")
        )
        runs = defaultdict(list)
        for cell, size, rows in sorted(tuple(r) for r in counted.collect()):
            runs[cell >> (shift - finer)].append((cell, size, rows))
        following: dict[int, tuple[int, list[int]]] = {}
        for key_range, (below, wanted) in unsettled.items():
            run = runs[key_range]
            ends = list(accumulate((size for _, size, _ in run), initial=below))
            for i in wanted:
                at = min(max(1, bisect_left(ends, targets[i])), len(run))
                cell, _, rows = run[at - 1]
                under, over = targets[i] - ends[at - 1], ends[at] - targets[i]
                if min(under, over) <= allowed or rows == 1 or finer == 0:
                    found[i] = min((cell + (over <= under)) << finer, (1 << KEY_BITS) - 1)
                else:
                    following.setdefault(cell, (ends[at - 1], []))[1].append(i)
        unsettled, shift, bits = following, finer, NEXT_BITS
    return [found[i] for i in range(len(targets))]


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_overhead: int = 8,
    pieces_per_shard: int = 16,
    tolerance: float = 0.02,
) -> DataFrame:
    """Put every document into a shard so that shards hold near equal bytes.

    Returns the whole documents with ``size`` (UTF-8 bytes plus ``row_overhead``), ``text_crc32``,
    ``shard`` and ``slot``, the row's gapless position in its shard; columns of these names in ``docs``
    are replaced.  Boundaries are found on a narrow table of sizes and keys, then the documents are
    exchanged once.  Each shard is made of ``pieces_per_shard`` runs of the sort order, so no task has to
    order a whole shard.

    A null text has no bytes, its CRC is that of the empty text.  Rows that repeat an id each get
    their own slot.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    text_bits = F.shiftrightunsigned(F.xxhash64(text), 24)
    id_bits = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("order")), 41)
    size = (F.octet_length(text).cast("long") + row_overhead).alias("size")
    sort_key = F.shiftleft(text_bits, 23).bitwiseOR(id_bits).alias("sort_key")
    keyed = stored(docs.select(size, sort_key), "shard-keys")
    cuts = F.lit(_boundaries(keyed, n_shards * pieces_per_shard, tolerance) or [0]).cast("array<bigint>")
    piece = F.size(F.filter(cuts, lambda cut: cut <= F.col("sort_key"))).alias("piece")
    shard = F.floor(F.col("piece") / pieces_per_shard).cast("int").alias("shard")

    counts = keyed.select(piece).groupBy("piece").agg(F.count(F.lit(1)).alias("rows")).select("*", shard)
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("piece", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    whole = docs.select(
        F.struct("*").alias("document"), F.col(id_col).alias("id"), size, F.crc32(text.cast("binary")).alias("text_crc32"), sort_key
    ).select("*", piece)
    in_piece = Window.partitionBy("piece").orderBy("sort_key", "id", "size", "text_crc32")
    kept = [c for c in docs.columns if c.lower() not in ("size", "text_crc32", "shard", "slot")]
    # One offset per piece: the table's size is set by the arguments, not by the data.
    return (
        whole.withColumn("position", F.row_number().over(in_piece) - 1)
        .join(F.broadcast(offsets), "piece")
        .select(*[F.col("document")[c].alias(c) for c in kept], "size", "text_crc32", "shard", (F.col("position") + F.col("offset")).alias("slot"))
    )
