import re

import pytest
from corpus_tables import ODD, documents, prose

from fleet_health.llm.ngram_join import near_duplicates, open_pairs


def shingles(text: str | None) -> frozenset:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Compare all pairs; the smallest id that links lead to."""
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def edited(words: list[str], places: list[int], mark: str) -> str:
    return " ".join(f"{mark}{w}" if i in places else w for i, w in enumerate(words))


@pytest.mark.parametrize("length", [5, 9, 14, 40, 200])
def test_matches_all_pairs(spark, length):
    base = prose(length, length)
    rows = [*ODD]
    for i in range(30):  # near copies that drift apart, so some are linked only through others
        rows.append((10 + i, edited(base, [i * 3 % length, length - 1] if i % 2 else [length - 1 - i // 4], f"e{i}")))
        rows.append((50 + i, " ".join(base[i % 5:]).upper() if i % 3 else " ".join([*base, *prose(i, length // 4)])))
        rows.append((90 + i, " ".join([*base[:length // 3], *prose(i, length)])))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, rows)).collect()}
    assert found == brute_force(rows)


def test_chain_of_links_is_one_group(spark):
    words = prose(1, 160)
    rows = [(i, " ".join(words[4 * i:4 * i + 60])) for i in range(20)]
    assert {r.component_id for r in near_duplicates(documents(spark, rows)).collect()} == {0}


def test_repeated_rows_and_empty_table(spark):
    found = near_duplicates(documents(spark, [(2, "a b c"), (2, "a b c"), (1, "A  b C"), (3, "a b d")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (2, 1), (3, 3)]
    assert near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("own_edits", "pairs"), [(8, 0), (7, 45)])
def test_copies_with_too_many_edits_are_not_paired(spark, own_edits, pairs):
    # Ten sets of 50 elements that list their own edits first and then share all others.
    rows = [(place, key, key, 50, place, 0) for key in range(1, 11) for place in range(own_edits, 15)]
    members = spark.createDataFrame(rows, "run long, set_key long, root long, n int, place int, main long")
    assert open_pairs(members).select("a", "b").distinct().count() == pairs
