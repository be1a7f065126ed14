"""Near duplicates by Jaccard similarity of word 5-grams: a size-aware heavy-light join.

Documents with equal sets of word runs are joined first, so that copies cost nothing later.  The rest is
split by set size, at the boundary that a cost estimate over all set sizes favours:

* Two small sets are similar exactly when they share a subset of a fixed size, so their subsets are listed
  and grouped.
* A large set is looked up in inverted lists.  Two similar sets share some of their rarest elements, so
  only those are listed, and sets whose first shared element comes too late need no comparison.

Components of similar documents are wanted, not all pairs.  In each list all members are compared with the
most typical of them; only members that end up in different components are then compared with each other.  A group of a
million near copies therefore takes about a million comparisons, and no link between components is lost.
"""

from __future__ import annotations

import math
import sys
from hashlib import blake2b
from itertools import combinations

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_health.llm.components import connected_components
from fleet_health.llm.membership import keep_possible_matches, key_bitmap
from fleet_health.llm.storage import stored

# The hashing runs in Python workers; pickled by value it needs no package on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = 5
#: Similar means 100 * intersection >= 75 * union.
SIMILAR = 75
LARGEST_SMALL_SET = 12
#: Similar sets meet in one list, and in one more for every so many elements.
PER_MEETING = 25


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing step of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
STEP = np.uint64(0xD6E8FEB86659FD93)


def word_runs(text: str | None) -> np.ndarray:
    """The distinct runs of five words as sorted 64-bit hashes; a shorter text is one run, an empty one none.

    Words are separated by ASCII white space; A to Z count as lower case.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    is_word = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(is_word.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    if not len(edges):
        return np.empty(0, np.int64)
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    letters = data[is_word]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    first = np.cumsum(lengths) - lengths  # where each word begins among the letters
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), STEP))
    words = _mix(np.add.reduceat(BYTES[letters] * powers[place], first))
    size = min(RUN, len(starts))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * STEP + words[i:len(words) - size + 1 + i]
    return np.unique(_mix(runs).view(np.int64))


def set_key(runs: np.ndarray) -> int:
    """A 64-bit digest of a whole set."""
    return int.from_bytes(blake2b(runs.tobytes(), digest_size=8).digest(), "little", signed=True)


def parities(runs: np.ndarray) -> np.ndarray:
    """256 bits in four numbers; each tells whether an odd number of elements falls on it."""
    odd = np.bincount(runs & 255, minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def least_overlap(a: int, b: int) -> int:
    """Elements that similar sets of these sizes share at least."""
    return -(-SIMILAR * (a + b) // (100 + SIMILAR))


def partner_sizes(a: int, most: int) -> list[int]:
    """Sizes up to ``most`` that a set similar to one of size ``a`` can have."""
    return [b for b in range(1, most + 1) if 100 * min(a, b) >= SIMILAR * max(a, b)]


def listed_elements(n: int) -> int:
    """How many of its rarest elements a set must list to meet every similar set ``1 + n // PER_MEETING`` times."""
    return n - -(-SIMILAR * n // 100) + 1 + n // PER_MEETING


def _best_boundary(sizes: dict[int, int], compare_cost: float = 20.0) -> int:
    """The largest size treated as small, by estimated rows: subsets below it, list entries and comparisons above."""

    def cost(boundary: int) -> float:
        subsets = sum(
            count * sum(math.comb(n, least_overlap(n, b)) for b in partner_sizes(n, boundary)) for n, count in sizes.items() if n <= boundary
        )
        listed = sum(count * (listed_elements(n) + compare_cost) for n, count in sizes.items() if 100 * n >= SIMILAR * (boundary + 1))
        return subsets + listed

    return min(range(LARGEST_SMALL_SET + 1), key=cost)


def _frequent_runs(docs: DataFrame, one_in: int = 8, least: int = 3, most: int = 100_000) -> np.ndarray:
    """Frequent runs, rarest first, estimated on one in ``one_in`` documents.

    The estimate only sets the order in which elements are listed, never which documents meet.
    """

    @F.udf("array<bigint>", useArrow=False)
    def runs(text: str | None):
        return word_runs(text).tolist()

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select(F.explode(runs("body")).alias("run"))
    frequent = sample.groupBy("run").count().where(F.col("count") >= least).orderBy(F.desc("count"), "run").limit(most)
    return np.array([r["run"] for r in frequent.collect()][::-1], np.int64)


def _small_set_links(sets: DataFrame, boundary: int) -> DataFrame:
    """Links among sets of at most ``boundary`` elements, by shared subsets of the size that similarity asks for."""

    @F.udf("array<struct<subset:bigint,smaller:int>>", useArrow=False)
    def subsets(elements: list[int]):
        n, found = len(elements), []
        for b in partner_sizes(n, boundary):
            pair = np.array([min(n, b), max(n, b)], np.int64)
            for subset in combinations(elements, least_overlap(n, b)):
                found.append((set_key(np.concatenate([pair, np.array(subset, np.int64)])), int(pair[0])))
        return found

    rows = sets.where(F.col("n") <= boundary).select("set_key", "n", F.explode(subsets("elements")).alias("s"))
    rows = stored(rows.select("set_key", "n", "s.subset", "s.smaller"), "small-subsets")
    # Every member is similar to one of the smaller size; without such a member the subset proves nothing.
    centre = rows.groupBy("subset").agg(F.min(F.struct("n", "set_key")).alias("centre"), F.count(F.lit(1)).alias("members"))
    centre = stored(centre.where("members > 1"), "small-centres")
    linked = rows.join(centre, "subset").where((F.col("centre.n") == F.col("smaller")) & (F.col("centre.set_key") != F.col("set_key")))
    return linked.select(F.col("set_key").alias("a"), F.col("centre.set_key").alias("b"))


def _can_be_similar() -> Column:
    """Whether sets ``a`` and ``b`` can be similar when the element at ``place_a`` and ``place_b`` is the first they share.

    All sets order their elements alike, so everything else that they share comes after that place in both.
    """
    shared = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return shared * (100 + SIMILAR) >= (F.col("n_a") + F.col("n_b")) * SIMILAR


def open_pairs(members: DataFrame) -> DataFrame:
    """The pairs of list members in different components that can still be similar.

    ``members`` has the columns ``run``, ``set_key``, ``root``, ``n``, ``place`` and ``main``, the list's largest component.
    Two similar sets are paired at least in the list of the first element that they share.  Copies with too many edits
    of their own to be similar to anything meet only in later lists, so a large group of them is not paired at all.
    """
    side = {s: [F.col("set_key").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("root", "n", "place")]] for s in "ab"}
    outside = members.where("root <> main").select("run", *side["a"])
    others = members.select("run", *side["b"], (F.col("root") == F.col("main")).alias("in_main"))
    met = outside.join(others, (outside["run"] == others["run"]) & F.expr("root_a <> root_b and (in_main or a > b)") & _can_be_similar())
    return met.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), *_sizes("n_a", "n_b"))


def _sizes(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("n_a"), F.greatest(a, b).alias("n_b")]


def _few_differences() -> Column:
    """Whether sets ``a`` and ``b`` can be similar by their parities.

    An element that only one of them has changes one bit, so they differ in at least as many elements as bits.
    """
    bits = F.zip_with("parities_a", "parities_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    different = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return different * (100 + SIMILAR) <= (F.col("n_a") + F.col("n_b")) * (100 - SIMILAR)


def _similar(pairs: DataFrame, sets: DataFrame, docs: DataFrame, least_meetings: Column) -> DataFrame:
    """The pairs (a, b) of set keys that really are similar, compared on the texts of one document each.

    ``pairs`` has a row for every list in which the two are paired, with the smaller and the larger of the two sizes as
    ``n_a`` and ``n_b``.  Pairs with fewer than ``least_meetings`` rows are left out.
    """
    fits = (100 * F.col("n_a") >= SIMILAR * F.col("n_b")) & (F.col("meetings") >= least_meetings)
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("meetings"), F.min("n_a").alias("n_a"), F.min("n_b").alias("n_b"))
    side = {s: sets.select(F.col("set_key").alias(s), F.col("first_id").alias(f"id_{s}"), F.col("parities").alias(f"parities_{s}")) for s in "ab"}
    pairs = stored(pairs.where(fits), "similar-enough").join(side["a"], "a").join(side["b"], "b")
    pairs = stored(pairs.where(_few_differences()).select("a", "b", "id_a", "id_b"), "similar-candidates")
    ids = pairs.select(F.col("id_a").alias("id")).union(pairs.select("id_b")).distinct()
    texts = keep_possible_matches(docs, F.col("doc_id"), stored(key_bitmap(ids, "id"), "similar-texts"))
    last: dict[str, np.ndarray] = {}

    def runs_of(text: str) -> np.ndarray:
        if text not in last:  # neighbouring pairs often share a text
            if len(last) > 1:
                last.clear()
            last[text] = word_runs(text)
        return last[text]

    @F.udf("boolean", useArrow=False)
    def similar(text_a: str, key_a: int, text_b: str, key_b: int):
        a, b = runs_of(text_a), runs_of(text_b)
        if set_key(a) != key_a or set_key(b) != key_b:  # another text under the same id
            return False
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * shared >= SIMILAR * (len(a) + len(b) - shared)

    with_a = pairs.join(texts.select(F.col("doc_id").alias("id_a"), F.col("body").alias("text_a")), "id_a")
    with_both = with_a.join(texts.select(F.col("doc_id").alias("id_b"), F.col("body").alias("text_b")), "id_b")
    return stored(with_both.where(similar("text_a", "a", "text_b", "b")).select("a", "b").distinct(), "similar-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join documents whose sets of word 5-grams have a Jaccard similarity of at least 0.75.

    Returns ``doc_id``, ``n_shingles`` (size of the document's set) and ``component_id``, the smallest id that
    links lead to.

    Null, empty and wordless texts have an empty set and link with nothing, not even each other.  Rows that
    repeat an id are compared each on its own.  An empty table gives an empty result.  Other columns are
    ignored.  Sets are told apart by 64-bit digests.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("body"))
    frequent = _frequent_runs(docs)
    order = np.argsort(frequent)
    by_value = frequent[order]

    @F.udf("n bigint, set_key bigint, listed array<bigint>, common bigint, elements array<bigint>, parities array<bigint>", useArrow=False)
    def profile(text: str | None):
        runs = word_runs(text)
        most = listed_elements(len(runs)) if len(runs) else 0
        at = np.minimum(np.searchsorted(by_value, runs), max(len(by_value) - 1, 0))
        known = by_value[at] == runs if len(by_value) else np.zeros(len(runs), bool)
        listed = runs[~known][:most]
        n_common = most - len(listed)
        if n_common:
            common = frequent[np.sort(order[at[known]])]
            listed = np.concatenate([listed, common[:n_common]])
        small = runs.tolist() if len(runs) <= LARGEST_SMALL_SET else None
        return len(runs), set_key(runs), listed.tolist(), n_common, small, parities(runs).tolist()

    profiles = stored(docs.select("doc_id", profile("body").alias("p")).select("doc_id", "p.*"), "word-run-sets")
    filled = profiles.where("n > 0")
    of_set = [F.first(c).alias(c) for c in ("n", "elements", "parities")]
    sets = stored(filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), *of_set), "distinct-sets")
    sizes = sets.where(F.col("n") <= 2 * LARGEST_SMALL_SET).groupBy("n").count().collect()
    boundary = _best_boundary({r["n"]: r["count"] for r in sizes})
    links = _small_set_links(sets, boundary)

    # Edited copies of a text list their rare edits first, so the set with the most common runs is the one that most
    # others derive from.  As the centre of its lists it joins them all; ties go by the key's lower bits.
    typical = F.shiftleft("common", 40).bitwiseOR(F.col("set_key").bitwiseAND(F.lit((1 << 40) - 1)))
    entries = filled.where(100 * F.col("n") >= SIMILAR * (boundary + 1)).select(F.posexplode("listed").alias("place", "run"), "set_key", "n", typical.alias("typical"))
    entries = entries.repartition("run")
    lists = entries.groupBy("run").agg(F.max_by("set_key", "typical").alias("centre"), F.max_by("n", "typical").alias("n_centre"), F.min("set_key").alias("first"), F.max("set_key").alias("last"))
    lists = lists.where("first <> last").select("run", "centre", "n_centre")
    shared = stored(entries.join(lists, "run").select("run", "set_key", F.col("n").cast("int").alias("n"), "place", "centre", "n_centre").distinct(), "shared-runs")
    to_centre = shared.where("set_key <> centre").select(F.col("set_key").alias("a"), F.col("centre").alias("b"), *_sizes("n", "n_centre"))
    links = stored(links.unionByName(_similar(to_centre, sets, docs, 1 + F.floor(F.col("n_a") / PER_MEETING))), "links")
    roots = connected_components(links)

    # What is left to compare: members of a list that are still in different components.
    members = shared.join(roots, shared["set_key"] == roots["node"], "left").select("run", "set_key", "n", "place", F.coalesce("root", "set_key").alias("root"))
    members = stored(members, "list-members")
    parts = members.groupBy("run", "root").count().groupBy("run").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count(F.lit(1)).alias("parts"))
    members = stored(members.join(stored(parts.where("parts > 1"), "open-lists"), "run"), "open-members")
    roots = stored(connected_components(links.unionByName(_similar(open_pairs(members), sets, docs, F.lit(1)))), "components")

    labelled = profiles.select("doc_id", "n", F.when(F.col("n") > 0, F.col("set_key")).alias("set_key"))
    labelled = labelled.join(roots, F.col("set_key") == F.col("node"), "left").select("doc_id", "n", F.coalesce("root", "set_key").alias("root"))
    labelled = stored(labelled, "labelled-sets")
    lowest = stored(labelled.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest")), "component-ids")
    return labelled.join(lowest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("lowest", "doc_id").alias("component_id")
    )
