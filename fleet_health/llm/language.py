"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams of a text in order of frequency.  A document belongs to
the language whose profile is closest by out-of-place distance: how far each of the document's n-grams is
from its place in the language's profile.
"""

from __future__ import annotations

import re
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health.llm.storage import stored

# The profiler runs in Python workers; pickled by value it needs no package on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GAPS = re.compile(r"[\W\d_]+")
LONGEST = 3
BITS = 21  # a code point; three of them fit into one integer


def ranked_ngrams(text: str | None, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` frequent n-grams of one to three characters as integers, with counts; ties by value."""
    letters = GAPS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):  # signs such as ½ are word characters but no letters
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    grams, current = [codes[codes != 32]], codes
    for n in range(2, LONGEST + 1):
        current = (current[:-1] << BITS) | codes[n - 1:]
        grams.append(current)
    values, counts = np.unique(np.concatenate(grams), return_counts=True)
    order = np.argsort(-counts, kind="stable")[:most]
    return values[order], counts[order]


def language_profiles(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id", size: int = 400, documents_per_language: int = 1000
) -> dict[str, list[int]]:
    """The most frequent n-grams of every language, in order.

    About ``documents_per_language`` documents of each language are read, chosen by a hash of their id.
    Rows without a language or text are left out.
    """
    docs = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    shares = {r[0]: min(1.0, documents_per_language / r[1]) for r in docs.groupBy(lang_col).count().collect()}
    if not shares:
        return {}
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col(lang_col))
    chosen = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)

    @F.udf("array<struct<gram:bigint,n:bigint>>", useArrow=False)
    def grams(text: str):
        values, counts = ranked_ngrams(text, 4 * size)
        return list(zip(values.tolist(), counts.tolist(), strict=True))

    counted = chosen.select(F.col(lang_col).alias("lang"), F.explode(grams(text_col)).alias("g")).groupBy("lang", "g.gram").agg(F.sum("g.n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = stored(counted.withColumn("place", place).where(F.col("place") <= size), "language-profiles")
    profiles: dict[str, list[int]] = {lang: [] for lang in sorted(shares)}
    for lang, gram in ranked.orderBy("lang", "place").select("lang", "gram").collect():
        profiles[lang].append(gram)
    return profiles


def identify(text: Column, profiles: dict[str, list[int]], size: int = 400) -> Column:
    """A struct of ``lang`` and ``score`` for a text column.

    The score is the runner-up's share of the two smallest distances: 0.5 when undecided, towards 1 when
    clear.  Languages whose texts hold no letter are never chosen.  Null texts and texts without letters give ``und`` and 0; equal distances go to the first name.
    """
    names = sorted(name for name, grams in profiles.items() if grams)
    known = []
    for name in names:
        grams = np.array(profiles[name], np.int64)
        order = np.argsort(grams)
        known.append((grams[order], order))

    @F.udf("lang string, score double", useArrow=False)
    def closest(body: str | None):
        grams, _ = ranked_ngrams(body, size)
        if not len(grams) or not names:
            return "und", 0.0
        places, distances = np.arange(len(grams)), []
        for values, ranks in known:
            at = np.minimum(np.searchsorted(values, grams), len(values) - 1)
            away = np.where(values[at] == grams, np.abs(ranks[at] - places), size)
            distances.append(int(away.sum()))
        order = sorted(range(len(names)), key=distances.__getitem__)
        best = distances[order[0]]
        second = distances[order[1]] if len(order) > 1 else size * len(grams)
        return names[order[0]], float(second / (best + second)) if best + second else 0.5

    return closest(text)
