"""The trie of shared conversation openings, found in sorted order without building a tree.

Conversations become paths of turn digests and are sorted.  In sorted order the members of a trie node
lie side by side, and two neighbours share as many turns as their longest common prefix (LCP) says.  A
sparse table of range minima over the LCPs lets every candidate prefix search its own left and right
extent by doubling steps, independently of all others; counts over the node's members and its whole
subtree are then differences of running sums.

The sorted conversations are cut into blocks, and every task works on whole blocks.  Only nodes whose
members run over the edge of a block (at most one path on either side) are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health.llm.mixing import count_words
from fleet_health.llm.storage import stored

#: Bytes that stand for one turn in a path.
TURN = 16
BLOCK = "part int, seq int, before int, after int, first binary, last binary, conv_ids binary, lengths binary, paths binary, words binary"
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends string, prefix binary, parent binary, part int, seq int"
)
NO_ENDS = hashlib.sha256().hexdigest()


def _paths(messages: Column) -> tuple[Column, Column]:
    """The conversation as one binary of turn digests, and the words of every turn."""

    def digest(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN)

    path = F.unhex(F.coalesce(F.array_join(F.transform(messages, digest), ""), F.lit("")))
    return path, F.coalesce(F.transform(messages, lambda turn: count_words(turn["text"])), F.expr("array()").cast("array<long>"))


def _turns(path: bytes) -> np.ndarray:
    return np.frombuffer(path, dtype=np.uint64).reshape(-1, TURN // 8)


def common_turns(one: bytes, other: bytes) -> int:
    """How many leading turns two paths share."""
    least = min(len(one), len(other))
    differs = (_turns(one[:least]) != _turns(other[:least])).any(axis=1)
    return int(differs.argmax()) if differs.any() else least // TURN


def _blocks(rows_per_block: int, turns_per_block: int):
    """Cut a sorted partition into blocks that know how many turns they share with their neighbours."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seq, rows, size, before = TaskContext.get().partitionId(), 0, [], 0, None

        def block(after: int | None) -> pd.DataFrame:
            ids, paths, words = zip(*rows)
            return pd.DataFrame([{
                "part": part, "seq": seq, "before": before, "after": after, "first": paths[0], "last": paths[-1],
                "conv_ids": np.array(ids, np.int64).tobytes(),
                "lengths": np.array([len(p) // TURN for p in paths], np.int64).tobytes(),
                "paths": b"".join(paths), "words": np.concatenate([*words, []]).astype(np.int64).tobytes(),
            }]).astype({"before": "Int32", "after": "Int32"})

        for frame in frames:
            for row in frame.itertuples(index=False, name=None):
                if len(rows) >= rows_per_block or size >= turns_per_block:
                    shared = common_turns(rows[-1][1], row[1])
                    yield block(shared)
                    seq, rows, size, before = seq + 1, [], 0, shared
                rows.append(row)
                size += len(row[1]) // TURN
        if rows:
            yield block(None)

    return cut


def _range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: level k holds the minimum of every run of 2 ** k values."""
    levels = [values]
    while 2 ** len(levels) <= len(values):
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def _least(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of each range first..last, from the two longest runs that cover it."""
    level = np.frexp(last - first + 1)[1] - 1
    found = np.empty(len(first), np.int64)
    for k in np.unique(level):
        at = level == k
        found[at] = np.minimum(levels[k][first[at]], levels[k][last[at] + 1 - 2**k])
    return found


def extents(levels: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every (position, depth), the first and last position that shares its first ``depth`` turns."""
    n, left, right = len(levels[0]), at.copy(), at.copy()
    for k in reversed(range(len(levels))):
        step = 2**k
        can = np.flatnonzero(right + step < n)
        can = can[levels[k][right[can] + 1] >= depth[can]]
        right[can] += step
        can = np.flatnonzero(left - step >= 0)
        can = can[levels[k][left[can] - step + 1] >= depth[can]]
        left[can] -= step
    return left, right


def _neighbour_prefixes(turns: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, before: int) -> np.ndarray:
    """Turns that every conversation shares with the one before it."""
    shared = np.minimum(lengths[1:], lengths[:-1])
    pair = np.repeat(np.arange(len(shared)), shared)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    differs = (turns[offsets[pair] + turn] != turns[offsets[pair + 1] + turn]).any(axis=1)
    np.minimum.at(shared, pair[differs], turn[differs])
    return np.concatenate([[before], shared])


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each of the first ``depth`` prefixes and the empty one."""
    running = hashlib.sha256()
    keys = [running.digest()[:TURN]]
    for turn in range(depth):
        running.update(path[turn * TURN : (turn + 1) * TURN])
        keys.append(running.copy().digest()[:TURN])
    return keys


def block_nodes(ids: np.ndarray, lengths: np.ndarray, paths: bytes, words: np.ndarray, before: int, after: int) -> pd.DataFrame:
    """All trie nodes with members in one block of sorted conversations.

    ``before`` and ``after`` are the turns shared with the neighbours outside, -1 where there is none.  Nodes that
    reach outside get a ``prefix`` key; all their counts are shares that add up over blocks.
    """
    n, offsets = len(ids), np.concatenate([[0], np.cumsum(lengths)])
    lcp = _neighbour_prefixes(_turns(paths), offsets, lengths, before)
    levels = _range_minima(lcp)

    # Every prefix is a candidate where it first occurs in the block.
    start = np.where(np.arange(n) == 0, 0, lcp + 1)
    count = lengths + 1 - start
    base = np.cumsum(count) - count
    at = np.repeat(np.arange(n), count)
    depth = np.arange(len(at)) - base[at] + start[at]
    left, right = extents(levels, at, depth)
    parent_left, _ = extents(levels, at, np.maximum(depth - 1, 0))
    parent = base[parent_left] + np.maximum(depth - 1, 0) - start[parent_left]
    new = depth > lcp[left]
    has_parent = depth > 0

    conv_id = _least(_range_minima(ids), left, right)
    children = np.bincount(parent[new & has_parent], minlength=len(at))
    leaf = np.concatenate([[0], np.cumsum(np.append(lcp[1:], after) < lengths)])
    running = np.concatenate([[0], np.cumsum(words)])
    shared_words = running[offsets[:-1] + np.maximum(lcp, 0)] - running[offsets[:-1]]
    shared_sum = np.concatenate([[0], np.cumsum(shared_words)])
    above = running[offsets[left] + np.maximum(depth - 1, 0)] - running[offsets[left]]
    later = left + new
    saved = shared_sum[right + 1] - shared_sum[later] - (right + 1 - later) * above

    # Members that end at a node come first among its members, in the order of their ids.
    goes_on = np.append((lcp[1:] == lengths[1:]) & (lcp[1:] == lengths[:-1]), False)
    run_ends = np.flatnonzero(~goes_on) + 1
    open_left, open_right = ~new, (right == n - 1) & (depth <= after)
    is_open = open_left | open_right
    ends = np.where(is_open, "", NO_ENDS).astype(object)
    for node in np.flatnonzero(lengths[left] == depth):
        last = run_ends[np.searchsorted(run_ends, left[node], side="right")]
        listed = ",".join(map(str, ids[left[node] : last].tolist()))
        ends[node] = listed if is_open[node] else hashlib.sha256(listed.encode()).hexdigest()

    keys = np.full(len(at), None, object)
    first, last = paths[: lengths[0] * TURN], paths[offsets[-2] * TURN :]
    for nodes, found in ((open_left, _prefix_keys(first, max(before, 0))), (open_right, _prefix_keys(last, max(after, 0)))):
        for node in np.flatnonzero(nodes):
            keys[node] = found[depth[node]]
    parent_open = is_open[parent] & has_parent
    return pd.DataFrame({
        "conv_id": conv_id, "depth": depth,
        "parent_conv_id": pd.array(conv_id[parent], "Int64"), "n_convs": right - left + 1, "n_children": children,
        "n_leaves": leaf[right + 1] - leaf[left], "saved_tokens": saved, "ends": ends,
        "prefix": keys, "parent": np.where(parent_open, keys[parent], None),
    }).assign(parent_conv_id=lambda f: f["parent_conv_id"].mask(~has_parent | parent_open))


def _nodes(seams: dict[int, tuple[int, int]]):
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                before = seams[row.part][0] if pd.isna(row.before) else int(row.before)
                after = seams[row.part][1] if pd.isna(row.after) else int(row.after)
                ids, lengths, words = (np.frombuffer(x, np.int64) for x in (row.conv_ids, row.lengths, row.words))
                yield block_nodes(ids, lengths, row.paths, words, before, after).assign(part=row.part, seq=row.seq)

    return find


def _seams(blocks: DataFrame) -> dict[int, tuple[int, int]]:
    """For every partition, the turns shared across its two edges: two numbers a partition."""

    @F.pandas_udf("int")
    def shared(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([-1 if a is None else common_turns(a, b) for a, b in zip(one, other)], dtype="int32")

    parts = blocks.groupBy("part").agg(F.min_by("first", "seq").alias("first"), F.max_by("last", "seq").alias("last"))
    previous = F.lag("last").over(Window.orderBy("part"))
    rows = parts.withColumn("previous", previous).select("part", shared("previous", "first").alias("shared")).orderBy("part").collect()
    return {row.part: (row.shared, after) for row, after in zip(rows, [*(r.shared for r in rows[1:]), -1])}


def _hash_ends(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per prefix over its lists of ids, which arrive in order; nothing but the running digest is kept."""
    prefix, running = None, None
    for frame in frames:
        for key, ends in zip(frame["prefix"], frame["ends"]):
            if key != prefix:
                if running:
                    yield pd.DataFrame({"prefix": [prefix], "ends": [running.hexdigest()]})
                prefix, running = key, hashlib.sha256(ends.encode())
            else:
                running.update(b"," + ends.encode())
    if running:
        yield pd.DataFrame({"prefix": [prefix], "ends": [running.hexdigest()]})


def prefix_trie(conversations: DataFrame, rows_per_block: int = 1024, turns_per_block: int = 65536) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one on.

    ``conversations`` has ``conv_id`` (long) and ``messages``, an array of structs with ``role`` and ``text``.
    Returns for every node: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id`` (null at the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of its subtree), ``saved_tokens`` (words that need
    not be processed again when the subtree's shared turns are computed once) and ``ends_sha256`` (digest of the
    comma-joined ids of the members that end there).

    A null role or text counts as an empty one, null messages as none.  Conversations without an id are left out;
    rows that repeat an id are members of their own.  An empty table has no nodes, not even a root.  One task needs
    24 bytes for each turn of a block, so texts may have any length.
    """
    path, words = _paths(F.col("messages"))
    paths = conversations.where("conv_id is not null").select("conv_id", path.alias("path"), words.alias("words"))
    paths = stored(paths, "trie-paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    blocks = stored(ordered.mapInPandas(_blocks(rows_per_block, turns_per_block), BLOCK), "trie-blocks")
    nodes = stored(blocks.mapInPandas(_nodes(_seams(blocks)), NODES), "trie-nodes")

    pieces = nodes.where("prefix is not null")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    wide = pieces.groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), *sums)
    ends = pieces.where("ends <> ''").select("prefix", "part", "seq", "ends")
    ends = ends.repartition("prefix").sortWithinPartitions("prefix", "part", "seq").select("prefix", "ends")
    ends = ends.mapInPandas(_hash_ends, "prefix binary, ends string")
    wide = stored(wide.join(ends, "prefix", "left").fillna(NO_ENDS, "ends"), "trie-wide-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", *(s for s in NODES.split() if s.startswith(("n_", "saved_"))), "ends"]
    every = nodes.where("prefix is null").select(*columns, "parent")
    every = every.unionByName(wide.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns, "parent"))
    parents = wide.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("wide_parent"))
    below = every.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("wide_parent"))
    return every.where("parent is null").select(*columns).unionByName(below.select(*columns)).withColumnRenamed("ends", "ends_sha256")
