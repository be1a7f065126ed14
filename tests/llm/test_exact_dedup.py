from collections import defaultdict

from corpus_tables import ODD, documents

from fleet_health.llm.exact_dedup import exact_duplicates


def test_groups_match_a_dictionary(spark):
    rows = [*ODD, (6, "Same Text"), (7, "same text"), (8, "same texT"), (9, "É"), (10, "é"), (11, "a" * 300 + "b"), (12, "a" * 300 + "c"), (13, "A" * 300 + "B")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(doc_id)
    expected = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    found = exact_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert {r.doc_id for r in found if r.text_sha256} >= {6, 7, 8, 11, 13}


def test_repeated_rows_stay_together(spark):
    found = exact_duplicates(documents(spark, [(1, "a"), (1, "a"), (2, "b")])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [(1, 1, 2, True), (1, 1, 2, True), (2, 2, 1, True)]


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
