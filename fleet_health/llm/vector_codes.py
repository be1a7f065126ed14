"""Compress vectors to product codes, with codebooks fitted by exact integer arithmetic over all rows.

Every vector is cut into equal parts, and each part is replaced by the number of its nearest codebook entry.
The parts are laid out once in Hilbert order, where neighbours in the order are neighbours in space, as flat
blocks with the smallest and largest value of every component and the sum of the block.  In each round a
block's box tells which entries can be nearest to any of its parts.  Where one entry is left, the block's sum
is all that is needed; elsewhere an integer kernel compares the parts with the few entries left.

Blocks are independent, so tasks share nothing but the small codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_health.llm.storage import stored

#: Vector components times this, rounded down, are the integers that all distances are taken between.
SCALE = 4096
#: Components from this size on have no code: their squares would need more than 128 bits.
LARGEST = 2.0**50
#: Integers below this keep sums of squares within 64 bits for parts of up to 2 ** 9 components.
SMALL = 2**26
BLOCK = "part int, n int, ids binary, marks binary, values binary, low binary, high binary, total array<decimal(38,0)>"
ASSIGNED = "vec_id long, mark long, part int, entry int, error decimal(38,0)"

Codebooks = dict[int, np.ndarray]


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of coordinates (unsigned, ``bits`` wide) along the Hilbert curve."""
    x = points.astype(np.uint64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for i in range(n):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(flip, below, swap).astype(np.uint64)
            x[i] ^= swap.astype(np.uint64)
    for i in range(1, n):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= parity
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << np.uint64(1)) | ((x[i] >> np.uint64(level)) & np.uint64(1))
    return key.astype(np.int64)


def _parts(n_parts: int, middle: tuple[int, int]):
    """Cut every vector into parts, each with its place in Hilbert order."""
    low, span = middle[0], max(middle[1] - middle[0], 1)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            values = np.stack(frame["values"].to_numpy()).reshape(len(frame), n_parts, -1)
            leading = values[:, :, :62]
            bits = max(1, min(8, 62 // leading.shape[2]))
            cells = np.clip((leading - low) * 2.0**bits / span, 0, 2**bits - 1).astype(np.int64)
            for part in range(n_parts):
                yield pd.DataFrame({
                    "part": part, "place": hilbert_keys(cells[:, part], bits), "vec_id": frame["vec_id"],
                    "mark": frame["mark"], "coords": [row.tobytes() for row in values[:, part]],
                })

    return cut


def _blocks(rows_per_block: int):
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            blocks = []
            for part, rows in frame.groupby("part"):
                for start in range(0, len(rows), rows_per_block):
                    some = rows.iloc[start : start + rows_per_block]
                    values = np.frombuffer(b"".join(some["coords"]), np.int64).reshape(len(some), -1)
                    low, high = values.min(axis=0), values.max(axis=0)
                    narrow = next(t for t in (np.int16, np.int32, np.int64) if low.min() >= np.iinfo(t).min and high.max() <= np.iinfo(t).max)
                    blocks.append((
                        part, len(some), some["vec_id"].to_numpy().tobytes(), some["mark"].to_numpy().tobytes(), values.astype(narrow).tobytes(),
                        low.tobytes(), high.tobytes(), _exact(values).sum(axis=0).tolist(),
                    ))
            yield _with_decimals(pd.DataFrame(blocks, columns=[c.split()[0] for c in BLOCK.split(", ")]), "total")

    return pack


def _with_decimals(frame: pd.DataFrame, column: str) -> pd.DataFrame:
    from decimal import Decimal

    return frame.assign(**{column: [[Decimal(int(v)) for v in row] if isinstance(row, list) else Decimal(int(row)) for row in frame[column]]})


def _exact(values: np.ndarray) -> np.ndarray:
    """64-bit integers where results stay within them, else Python's unbounded ones."""
    return values if not values.size or np.abs(values).max() < SMALL else values.astype(object)


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Entries that may be nearest to some point of the box: none is certainly nearer to every point.

    An entry stays when its least distance to the box is no larger than the smallest of all greatest distances,
    so ties stay too.
    """
    low, high, entries = (_exact(x) for x in (low, high, entries))
    outside = np.maximum(np.maximum(low - entries, entries - high), 0)
    across = np.maximum(abs(entries - low), abs(high - entries))
    return np.flatnonzero((outside**2).sum(axis=1) <= (across**2).sum(axis=1).min())


def nearest(values: np.ndarray, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest listed entry of every row (the lower one of equally near ones), and its squared distance."""
    values, few = _exact(values), _exact(entries[listed])
    distances = np.stack([((values - entry) ** 2).sum(axis=1) for entry in few], axis=1)
    best = distances.argmin(axis=1)
    return listed[best], distances[np.arange(len(values)), best]


def _values(row) -> np.ndarray:
    width = len(row.values_) // row.n
    dim = len(row.low) // 8
    return np.frombuffer(row.values_, f"i{width // dim}" if dim else np.int64).reshape(row.n, dim).astype(np.int64)


def _sums(codebooks: Codebooks):
    """Per task, the number and the sum of the parts that each entry is nearest to."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[int, int], list] = {}

        def count(part: int, entry: int, n: int, total: list) -> None:
            old = found.get((part, entry))
            found[part, entry] = [n, total] if old is None else [old[0] + n, [a + b for a, b in zip(old[1], total)]]

        for frame in frames:
            for row in frame.rename(columns={"values": "values_"}).itertuples(index=False):
                entries = codebooks[row.part]
                listed = shortlist(np.frombuffer(row.low, np.int64), np.frombuffer(row.high, np.int64), entries)
                if len(listed) == 1:
                    count(row.part, int(listed[0]), row.n, [int(v) for v in row.total])
                    continue
                values = _values(row)
                best, _ = nearest(values, entries, listed)
                for entry in np.unique(best):
                    mine = values[best == entry]
                    count(row.part, int(entry), len(mine), [int(v) for v in _exact(mine).sum(axis=0)])
        rows = [(part, entry, dim, n, v) for (part, entry), (n, total) in found.items() for dim, v in enumerate(total)]
        yield _with_decimals(pd.DataFrame(rows, columns=["part", "entry", "dim", "n", "total"]), "total")

    return add


def _assign(codebooks: Codebooks):
    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.rename(columns={"values": "values_"}).itertuples(index=False):
                entries = codebooks[row.part]
                listed = shortlist(np.frombuffer(row.low, np.int64), np.frombuffer(row.high, np.int64), entries)
                best, error = nearest(_values(row), entries, listed)
                ids, marks = np.frombuffer(row.ids, np.int64), np.frombuffer(row.marks, np.int64)
                yield _with_decimals(pd.DataFrame({"vec_id": ids, "mark": marks, "part": row.part, "entry": best, "error": error}), "error")

    return code


def _fit(blocks: DataFrame, codebooks: Codebooks, rounds: int) -> Codebooks:
    """Move every entry to the rounded-down mean of its parts, ``rounds`` times; unused entries stay."""
    for _ in range(rounds):
        sums = blocks.mapInPandas(_sums(codebooks), "part int, entry int, dim int, n long, total decimal(38,0)")
        moved = {part: entries.copy() for part, entries in codebooks.items()}
        # One row per codebook component, whatever the number of vectors.
        for row in sums.groupBy("part", "entry", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            moved[row.part][row.entry, row.dim] = int(row.total) // row.n
        codebooks = moved
    return codebooks


def integer_vector(vector: Column) -> Column:
    """The components times ``SCALE``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))


def vector_codes(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6, rows_per_block: int = 256) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebook of every part.

    ``vectors`` has ``vec_id`` (long), ``embedding`` and ``label``.  Codebooks start from the vectors with the
    smallest ids.  Returns rows of ``vec_id``, ``label``, ``code`` (two hex digits per part) and ``error`` (squared
    distance between the integer vector and what its code stands for).

    Vectors that are null or hold a null, NaN or infinite component are left out.  A vector that cannot be cut
    like the first one (another length), or with a component of ``LARGEST`` or more, stays with a null code and error.
    Repeated rows each get their code.  Without any vector there are no codebooks.  At most 8 parts and 256 entries.
    """
    if not (1 <= n_parts <= 8 and 1 <= n_entries <= 256):
        raise ValueError("codes hold up to 8 parts of up to 256 entries")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    kept = vectors.where(F.col("embedding").isNotNull() & ~F.exists("embedding", bad)).select("vec_id", "label", "embedding")
    kept = kept.withColumn("mark", F.xxhash64("embedding", "label"))
    fits = (F.size("embedding") > 0) & (F.size("embedding") % n_parts == 0) & F.forall("embedding", lambda x: F.abs(x) < LARGEST)
    fitting = kept.where(fits)
    lowest = fitting.select(F.size("embedding").alias("size"), "vec_id").orderBy("vec_id", "size").first()
    size = lowest["size"] if lowest else n_parts
    fitting = fitting.where(F.size("embedding") == size).select("vec_id", "mark", integer_vector(F.col("embedding")).alias("values"))
    first = fitting.orderBy("vec_id", "values").limit(n_entries).collect()
    starts = np.array([row["values"] for row in first], np.int64).reshape(-1, n_parts, size // n_parts)
    codebooks = {part: starts[:, part].copy() for part in range(n_parts)}

    middle = fitting.agg(F.percentile_approx(F.array_min("values"), 0.5), F.percentile_approx(F.array_max("values"), 0.5)).first()
    parts = fitting.mapInPandas(_parts(n_parts, (middle[0] or 0, middle[1] or 0)), "part int, place long, vec_id long, mark long, coords binary")
    order = ["part", "place", "vec_id"]
    blocks = stored(parts.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_blocks(rows_per_block), BLOCK), "vector-blocks")
    codebooks = _fit(blocks, codebooks, rounds)

    # A vector's parts and its own row come together in one grouping; equal rows are told apart by their number only.
    shifted = F.expr(f"shiftleft(cast(entry as bigint), 8 * ({n_parts - 1} - part))")
    pieces = blocks.mapInPandas(_assign(codebooks), ASSIGNED).select(
        "vec_id", "mark", shifted.alias("word"), "error", F.lit(None).cast(kept.schema["label"].dataType).alias("label"), F.lit(0).alias("copies")
    )
    rows = kept.select("vec_id", "mark", F.lit(None).cast("long").alias("word"), F.lit(None).cast("decimal(38,0)").alias("error"), "label", F.lit(1).alias("copies"))
    whole = pieces.unionByName(rows).groupBy("vec_id", "mark").agg(
        F.bit_or("word").alias("word"), F.sum("error").alias("error"), F.max("label").alias("label"), F.sum("copies").alias("copies")
    )
    code = F.lower(F.lpad(F.hex("word"), 2 * n_parts, "0"))
    each = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return whole.select("vec_id", "label", code.alias("code"), (F.col("error") / F.col("copies")).cast("decimal(38,0)").alias("error"), each.alias("copy")).drop("copy"), codebooks


def codebooks_digest(codebooks: Codebooks) -> str:
    """SHA-256 of all components by part, entry and position."""
    values = [str(v) for part in sorted(codebooks) for v in codebooks[part].ravel().tolist()]
    return hashlib.sha256(",".join(values).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error of all vectors with an equal label; those without one count together."""
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label")), "left").drop("of_label")
