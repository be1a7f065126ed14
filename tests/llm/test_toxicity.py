import os
from itertools import combinations

import pytest
from corpus_tables import ODD, documents
from pyspark.sql import functions as F

from fleet_health.llm.jobs import toxicity_scores
from fleet_health.llm.toxicity import best_segments, fit_toxicity, toxicity


def test_segments_are_the_best_disjoint_ones():
    """The best segment of all is found, then the best on either side of it, and so on."""

    def recursive(scores, low, high):
        spans = [(sum(scores[a:b]), -(b - a), a, b) for a, b in combinations(range(low, high + 1), 2)]
        best = max(spans, default=(0,))
        if best[0] <= 0:
            return []
        return [*recursive(scores, low, best[2]), (best[2], best[3], best[0]), *recursive(scores, best[3], high)]

    for seed in range(60):
        scores = [(seed * 31 + i * i * 17 + i * seed) % 23 - 12.0 + i / 64 for i in range(14)]
        assert best_segments(list(enumerate(scores))) == recursive(scores, 0, len(scores))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_quality(spark, data_dir, size):
    folder = os.path.join(data_dir, size)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    caught = sum(r.predicted and r.toxic for r in found)
    assert caught >= 0.75 * sum(r.toxic for r in found)
    assert caught >= 0.85 * sum(r.predicted for r in found)
    toxic, clean = ([r.score for r in found if r.toxic == label] for label in (1, 0))
    ranked_right = sum((t > c) + (t == c) / 2 for t in toxic for c in clean) / len(toxic) / len(clean)
    assert ranked_right > 0.88


def test_odd_rows_and_missing_labels(spark):
    own = ["abcdefghij"[i % 10] * 9 + "klmnop"[i // 10] * 9 for i in range(60)]
    docs = documents(spark, [(i, f"{own[i]} words here {'nasty' if i % 2 else 'mild'}") for i in range(60)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(3, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels, certainty=1.0)
    assert set(model.scores) == {"nasty"}
    scored = documents(spark, [*ODD, (6, "a nasty thing")]).select("doc_id", toxicity(F.col("text"), model).alias("t"))
    found = {r.doc_id: r.t for r in scored.collect()}
    assert all(found[i].score == 0 and found[i].passages == [] for i, _ in ODD)
    assert [(p.start, p.end) for p in found[6].passages] == [(1, 2)]
    assert fit_toxicity(docs, labels.where("toxic = 0")).scores == {}
