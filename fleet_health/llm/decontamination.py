"""Find benchmark items inside training documents.

The test items form a BM25 inverted index.  Every passage of every document is a query against it.  As in
block-max WAND, the lists of frequent terms stay closed until rarer terms make a hit possible, and upper
bounds per block of items rule out most of the index; the remaining items are scored exactly, and all items
above the threshold are retrieved.  A retrieved item counts as leaked when both its question and
its answer are found in the passage.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The searcher runs in Python workers; pickled by value it needs no package on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = re.compile(r"\w+")
SENTENCE_END = re.compile(r"[.!?:]\s+|\n")
SHINGLE = 5
BLOCK = 32
SHORTEST_STEP = 64
ASIDE = 0.3
LEAK = "array<struct<item_id:bigint,score:double,question:double,answer:double>>"


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; a shorter text is one run, an empty one has none."""
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def passage_step(n_words: int) -> int:
    """Words between the starts of passages that hold an item of this length: a power of two, at least its length."""
    return max(SHORTEST_STEP, 1 << (n_words - 1).bit_length())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """An item's answer is its last sentence or line; an item of one sentence is all question."""
    ends = [m.end() for m in SENTENCE_END.finditer(text.strip())]
    cut = ends[-1] if ends else len(text)
    return words_of(text.strip()[:cut]), words_of(text.strip()[cut:])


class ItemIndex:
    """Inverted lists in blocks of items, each with the highest weight that a term has in the block.

    All items share one length of passage, ``2 * step`` words; ``step`` is at least the longest item.

    Weights are BM25 impacts divided by the item's score for its own text, so one threshold between 0 and
    1 suits all items.
    """

    def __init__(self, items: list[tuple[int, str]], step: int, frequencies: dict[str, int], n_items: int, mean_length: float, k1: float = 1.2, b: float = 0.75):
        self.ids = [i for i, _ in items]
        self.parts = [tuple(shingles(part) for part in question_and_answer(text)) for _, text in items]
        self.step = step
        lists: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for number, (_, text) in enumerate(items):
            counts = Counter(words_of(text))
            length = sum(counts.values())
            impacts = {
                w: math.log(1 + (n_items - frequencies[w] + 0.5) / (frequencies[w] + 0.5)) * c * (k1 + 1) / (c + k1 * (1 - b + b * length / mean_length))
                for w, c in counts.items()
            }
            own = sum(impacts.values())
            for w, impact in impacts.items():
                lists[w].append((number, impact / own))
        self.postings: dict[tuple[str, int], list[tuple[int, float]]] = defaultdict(list)
        for w, postings in lists.items():
            for number, impact in postings:
                self.postings[w, number // BLOCK].append((number, impact))
        # The most frequent terms are set aside as long as no item gets more than ASIDE from them.
        aside, self.terms = [0.0] * len(items), lists.keys()
        self.bounds: dict[str, list[tuple[int, float]]] = {}
        for w, postings in sorted(lists.items(), key=lambda t: (-len(t[1]), t[0])):
            if all(aside[number] + impact <= ASIDE for number, impact in postings):
                for number, impact in postings:
                    aside[number] += impact
            else:
                blocks = sorted({number // BLOCK for number, _ in postings})
                self.bounds[w] = [(block, max(impact for _, impact in self.postings[w, block])) for block in blocks]

    def search(self, passage: list[str], threshold: float) -> list[tuple[int, float]]:
        """All items that score at least the threshold (above ``ASIDE``) for a passage."""
        words = set(passage)
        bounds: dict[int, float] = defaultdict(float)
        for w in words & self.bounds.keys():
            for block, most in self.bounds[w]:
                bounds[block] += most
        scores: dict[int, float] = defaultdict(float)
        for block in [block for block, most in bounds.items() if most + ASIDE >= threshold]:
            for w in words & self.terms:
                for number, impact in self.postings.get((w, block), ()):
                    scores[number] += impact
        return [(number, score) for number, score in scores.items() if score >= threshold]

    def leaks(self, words: list[str], threshold: float, overlap: float) -> list[tuple[int, float, float, float]]:
        """Items whose question and answer both occur in a passage of the text, each with its best passage.

        Passages overlap by half, so every item lies whole in one.
        """
        best: dict[int, tuple[float, float, float]] = {}
        for start in range(0, max(1, len(words) - self.step), self.step):
            passage = words[start:start + 2 * self.step]
            hits = self.search(passage, threshold)
            held = shingles(passage) if hits else set()
            for number, score in hits:
                shares = [self._share(part, held, passage) for part in self.parts[number]]
                if min(shares) >= overlap:
                    best[number] = max(best.get(number, (0.0, 0.0, 0.0)), (score, *shares))
        return [(self.ids[number], *found) for number, found in sorted(best.items())]

    @staticmethod
    def _share(part: set[tuple[str, ...]], held: set[tuple[str, ...]], passage: list[str]) -> float:
        """Share of a part's word runs that a passage holds; a part of fewer than five words must occur as it is."""
        if not part:
            return 1.0
        size = len(next(iter(part)))
        if size < SHINGLE:
            held = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)}
        return len(part & held) / len(part)


def leak_finder(
    items: DataFrame, threshold: float = 0.7, overlap: float = 0.75, index_bytes: int = 32_000_000
) -> Callable[[Column], Column]:
    """Index the test items (``item_id``, ``text``); the result turns a text column into its leaked items.

    The index is shipped to the executors in parts of about ``index_bytes`` of item text; more items mean
    more parts, each searched with every passage.  The length of the passages follows from an item's own
    length, whatever other items there are.  Items without words match nothing; items that repeat a
    text are all reported.
    """
    items = items.select("item_id", "text").where("item_id is not null and text is not null")
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0))
    n_items, n_words, n_bytes = items.agg(F.count(F.lit(1)), F.sum(F.size(tokens)), F.sum(F.octet_length("text"))).first()
    parts = max(1, math.ceil((n_bytes or 0) / index_bytes))
    items = items.select("item_id", "text", F.pmod(F.xxhash64("item_id"), F.lit(parts)).alias("part"), F.array_distinct(tokens).alias("words"))
    words = items.select("part", F.explode("words").alias("word"))
    searches = []
    for part in range(parts):
        held = sorted((r["item_id"], r["text"]) for r in items.where(F.col("part") == part).collect() if words_of(r["text"]))
        counted = words.join(words.where(F.col("part") == part).select("word").distinct(), "word").groupBy("word").count()
        frequencies = defaultdict(lambda: 1, {r["word"]: r["count"] for r in counted.collect()})
        by_step = defaultdict(list)
        for item in held:
            by_step[passage_step(len(words_of(item[1])))].append(item)
        if held:
            indexes = [ItemIndex(by_step[step], step, frequencies, n_items, max(1.0, n_words / n_items)) for step in sorted(by_step)]
            searches.append(_search(indexes, threshold, overlap))
    return lambda text: F.concat(F.array().cast(LEAK), *[search(text) for search in searches])


def _search(indexes: list[ItemIndex], threshold: float, overlap: float) -> Callable[[Column], Column]:
    @F.udf(LEAK, useArrow=False)
    def search(text: str | None):
        words = words_of(text)
        return [leak for index in indexes for leak in index.leaks(words, threshold, overlap)]

    return search


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Leaked benchmark items per document: ``doc_id`` and ``leaks`` (item, score, overlap of its two parts).

    Documents without text match nothing.  An empty table on either side gives no leaks.  Rows that repeat an
    id are searched each on its own.  Other columns are ignored.
    """
    return docs.select(F.col(id_col).alias("doc_id"), leak_finder(items, **options)(F.col(text_col)).alias("leaks"))
