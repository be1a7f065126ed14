from collections import Counter

from corpus_tables import ODD, documents

from fleet_health.llm import mixing
from fleet_health.llm.mixing import mix_schedule, mix_sources, mixed_documents


def expected_targets(sizes: dict, weights=(5, 2, 1), volume=1.5) -> dict:
    """Hand out words by weight, again and again, until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed: dict = {}
    while True:
        rest = volume * sum(sizes.values()) - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        shares = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: 2.0 * sizes[s] for s in free if shares[s] > 2 * sizes[s]}
        if not above:
            return fixed | shares
        fixed |= above


def test_targets_are_met(spark):
    sources = ["a", "b", "c", "d", None]
    rows = [(i, "one two  three\n" * (i % 40), "en", sources[0 if i % 3 == 0 else i % 5]) for i in range(600)]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    targets = expected_targets(sizes)
    found = mix_sources(documents(spark, rows)).collect()
    source_of = {r[0]: r[3] for r in rows}
    taken = Counter()
    for r in found:
        assert r.taken <= 2 * r.size and r.source_size == sizes[source_of[r.doc_id]]
        assert abs(r.target - targets[source_of[r.doc_id]]) < 1e-6 * r.target
        taken[source_of[r.doc_id]] += r.taken
    assert len(found) == 600
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sources)
    again = mix_sources(documents(spark, rows[::-1])).collect()
    assert sorted(again) == sorted(found)


def test_schedule_interleaves_the_sources_and_agrees_with_what_is_taken(spark):
    docs = documents(spark, [(i, "w " * (10 + 90 * (i % 3)), "en", "abc"[i % 3]) for i in range(300)])
    schedule = sorted(mix_schedule(docs).collect())
    taken = Counter()
    for r in schedule:
        taken[r.doc_id] += r.n_words
    rows = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert {i: r.taken for i, r in rows.items() if r.taken} == taken
    # Any long stretch of the mix holds the sources in about the shares of the whole.
    whole = Counter("abc"[r.doc_id % 3] for r in schedule for _ in range(r.n_words))
    half = len(schedule) // 2
    part = Counter("abc"[r.doc_id % 3] for r in schedule[:half] for _ in range(r.n_words))
    assert all(abs(part[s] / part.total() - whole[s] / whole.total()) < 0.03 for s in "abc")


def test_points_decide_the_order(spark, monkeypatch):
    docs = documents(spark, [(i, "w " * 100, "en", "ab"[i % 2]) for i in range(60)])
    order = [r.doc_id for r in mixed_documents(docs).collect()]
    monkeypatch.setattr(mixing, "GOLDEN", 0.0)
    monkeypatch.setattr(mixing, "GOLDEN_HIGH", 0.0)
    other = [r.doc_id for r in mixed_documents(docs).collect()]
    assert sorted(order) == sorted(other) and order != other


def test_mixed_documents_are_whole_except_where_a_source_ends(spark):
    texts = {i: " " * (i % 2) + " ".join(f"{i}-{k}" for k in range(50)) + "\n" for i in range(60)}
    docs = documents(spark, [(i, text, "en", "ab"[i % 2]) for i, text in texts.items()])
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert max(Counter(r.doc_id for r in rows).values()) == 2
    cut = [r for r in rows if r.text != texts[r.doc_id]]
    assert len(cut) <= 2 and all(texts[r.doc_id].startswith(r.text) for r in cut)
    words = {r.doc_id: r.taken for r in mix_sources(docs).collect()}
    found = Counter()
    for r in rows:
        found[r.doc_id] += len(r.text.split())
    assert found == {i: n for i, n in words.items() if n}


def test_a_source_of_one_long_document_is_cut_not_lost(spark):
    long = " ".join(str(k) for k in range(5000))
    docs = documents(spark, [(0, long, "en", "b"), *((i, "w " * 100, "en", "a") for i in range(1, 21))])
    options = {"volume": 0.5, "weights": (3, 1)}
    taken = {r.doc_id: r.taken for r in mix_sources(docs, **options).collect()}
    found = [r.text for r in mixed_documents(docs, **options).collect() if r.doc_id == 0]
    assert 0 < taken[0] < 2500 and found == [" ".join(long.split()[:taken[0]])]


def test_odd_rows_and_empty_table(spark):
    found = {r.doc_id: (r.size, r.taken) for r in mix_sources(documents(spark, ODD)).collect()}
    assert found[1] == found[2] == found[3] == (0, 0)
    assert found[4][0] == found[5][0] == 1
    assert mix_sources(documents(spark, [])).count() == 0
    assert mixed_documents(documents(spark, [])).count() == 0
    assert {r.doc_id for r in mixed_documents(documents(spark, ODD)).collect()} <= {4, 5}
    clashing = documents(spark, [(i, "w " * 100) for i in range(9)]).selectExpr("*", "1 AS position", "2 AS n_words", "3 AS document")
    assert {(r.position, r.n_words, r.document) for r in mixed_documents(clashing).collect()} == {(1, 2, 3)}
