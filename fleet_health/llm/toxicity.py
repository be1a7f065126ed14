"""Toxic passages by maximum-scoring segment search.

Every word gets a log-odds score between toxic and clean training documents, with a Dirichlet prior that
follows how common the word is overall.  Words without significant evidence cost a little.  One linear scan
over a document finds all maximal segments whose scores add up, and extreme-value statistics tell how
surprising the best sum would be in a clean document of the same length.
"""

from __future__ import annotations

import math
import re
import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_health.llm.storage import stored

# The scorer runs in Python workers; pickled by value it needs no package on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = re.compile(r"[^\W\d_]+")
LEAST_SCORE = 1.5
RESULT = "score double, passages array<struct<start:int,end:int,score:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """``scores``: log-odds of telling words; ``drift``: cost of any other word; ``chance``: how often a word of a
    clean document has a score; ``least``: the lowest score."""

    scores: dict[str, float]
    drift: float
    chance: float
    least: float


def _training_features(docs: DataFrame, labels: DataFrame, most_documents: int) -> DataFrame:
    """Distinct words per training document: ``toxic``, ``features``, ``n_words``.

    Copies and near copies of one text must not count as separate evidence: documents that share their
    label and their two longest words count once.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    # A bounded number of labelled ids, so the join below can always broadcast them.
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    words = F.regexp_extract_all(F.lower(F.col("text")), F.lit(r"\p{L}+"), F.lit(0))
    docs = docs.join(F.broadcast(chosen), "doc_id").where("text is not null").select("doc_id", "toxic", words.alias("words"))
    longest = F.slice(F.sort_array(F.transform(F.array_distinct("words"), lambda w: F.struct(F.length(w), w)), False), 1, 2)
    first = docs.groupBy(F.xxhash64(longest), "toxic").agg(F.min_by("words", "doc_id").alias("words"))
    docs = stored(first.select("toxic", "words"), "toxicity-sample")
    return docs.select("toxic", F.array_distinct("words").alias("features"), F.size("words").alias("n_words"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, most_documents: int = 20000, prior_share: float = 0.1, certainty: float = 1.5, least_documents: int = 3
) -> ToxicityModel:
    """Learn word scores from labelled documents (``docs``: doc_id, text; ``labels``: doc_id, toxic 0 or 1).

    At most ``most_documents`` labelled documents are used.  A word keeps the lower bound of its log-odds,
    ``certainty`` standard errors below the estimate, if that is above ``LEAST_SCORE``; rarer evidence is not trusted.
    The prior weighs as much as ``prior_share`` of the documents, so small label tables teach words too.
    Null texts and null labels are left out.  Without examples of both labels no word scores.
    """
    features = _training_features(docs, labels, most_documents)
    totals = features.groupBy("toxic").agg(F.count(F.lit(1)), F.sum("n_words")).collect()
    n = {toxic: rows for toxic, rows, _ in totals}
    clean_words = sum(words for toxic, _, words in totals if toxic == 0)
    if not n.get(0) or not n.get(1):
        return ToxicityModel({}, 0.02, 1.0, 1.0)
    counted = features.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("y1"), F.sum(1 - F.col("toxic")).alias("y0")
    )
    prior = prior_share * (n[0] + n[1])
    share = (F.col("y1") + F.col("y0")) / (n[0] + n[1])
    a1, a0 = F.col("y1") + share * prior, F.col("y0") + share * prior

    def log_odds(a: Column, rows: int) -> Column:
        return F.log(a / (rows + prior + 1 - a))

    bound = log_odds(a1, n[1]) - log_odds(a0, n[0]) - certainty * F.sqrt(1 / a1 + 1 / a0)
    kept = counted.where(F.col("y1") >= least_documents).select("feature", bound.alias("score"), "y0").where(F.col("score") > LEAST_SCORE).collect()
    scores = {r["feature"]: r["score"] for r in kept}
    # Words were chosen for being rare in clean documents, so new ones will hold them a little more often.
    stray = sum(r["y0"] + 0.5 for r in kept)
    return ToxicityModel(scores, 0.02, (stray + 1) / max(clean_words, 1), min(scores.values(), default=1.0))


def best_segments(items: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end exclusive, sum) of (position, score) items, in one pass.

    Ruzzo and Tompa's method: a new positive item joins back over earlier segments as long as that raises
    the sum.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before the segment, sum at its end
    total = 0.0
    for position, score in items:
        before, total = total, total + score
        if score <= 0:
            continue
        start = position
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= before:
                at -= 1
            if at < 0 or found[at][3] >= total:
                break
            start, before = found[at][0], found[at][2]
            del found[at:]
        found.append((start, position + 1, before, total))
    return [(start, end, after - before) for start, end, before, after in found]


def score_text(text: str | None, model: ToxicityModel) -> tuple[float, list[tuple[int, int, float]]]:
    """The document's score and its passages as (first word, end word, sum), strongest evidence kept whole."""
    scores, items, previous, n = model.scores, [], -1, 0
    for n, word in enumerate(WORDS.findall((text or "").lower()), 1):
        if word in scores:
            items += [(n - 2, -model.drift * (n - 2 - previous)), (n - 1, scores[word])]
            previous = n - 1
    passages = best_segments(items)
    if not passages:
        return 0.0, []
    best = max(s for _, _, s in passages)
    expected = model.chance * n * math.exp(model.least - best)
    return math.exp(-expected), passages


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (0 to 1) and ``passages`` (word positions and sums) for a text column.

    The score is the chance that a clean document of this length has no segment as strong as the best one
    found.  Null, empty and wordless texts score 0.
    """

    @F.udf(RESULT, useArrow=False)
    def score(body: str | None):
        return score_text(body, model)

    return score(text)
