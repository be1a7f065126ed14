from corpus_tables import ODD, documents, prose

from fleet_health.llm.line_templates import drop_recurring_lines


def words(seed: int, n: int) -> list[str]:
    """Like ``prose``, in letters only: words with digits are never part of a template."""
    return [w.translate(str.maketrans("0123456789", "abcdefghij")) for w in prose(seed, n)]


def test_templates_with_variable_fields_are_dropped(spark):
    names = ["ann", "bo", "cy", "di", "ed", "flo"]
    rows = [
        (i, "\n".join([" ".join(prose(i, 30)), f"Posted on day {i} by {names[i % 6]}{'x' * i} in the forum", " ".join(prose(900 + i, 30))]))
        for i in range(40)
    ]
    found = {r.doc_id: r for r in drop_recurring_lines(documents(spark, rows)).collect()}
    for doc_id, text in rows:
        lines = text.split("\n")
        assert (found[doc_id].dropped, found[doc_id].n_lines, found[doc_id].text) == ([1], 3, f"{lines[0]}\n{lines[2]}")


def test_copies_of_one_document_keep_their_lines(spark):
    text = "\n".join(" ".join(f"{w}a" for w in prose(i, 12)) for i in range(5))
    found = drop_recurring_lines(documents(spark, [(i, text) for i in range(50)])).collect()
    assert len(found) == 50 and all(r.dropped == [] and r.text == text for r in found)


def test_blocks_of_lines_and_paragraphs_between_blank_lines_are_dropped(spark):
    licence = [" ".join(words(800 + k, 6)) for k in range(5)]
    rows = [(i, "\n".join([" ".join(words(i, 60)), *licence, "", " ".join(words(810, 8)), "", " ".join(words(900 + i, 60))])) for i in range(30)]
    found = drop_recurring_lines(documents(spark, rows)).collect()
    assert len(found) == 30 and all(r.dropped == [1, 2, 3, 4, 5, 7] for r in found)


def test_fields_with_common_values_and_short_lines(spark):
    places, parts = [words(k, 1)[0] for k in range(20)], [words(100 + k, 1)[0] for k in range(20)]
    rows = [
        (i, "\n".join([" ".join(words(1000 + i, 30)), f"Posted on day {i % 9} in {places[i % 20]} under {parts[i // 20]}", "}", "All rights reserved"]))
        for i in range(400)
    ]
    found = drop_recurring_lines(documents(spark, rows)).collect()
    assert len(found) == 400 and all(r.dropped == [1, 3] for r in found)


def test_near_duplicates_keep_their_lines(spark):
    lines = [words(k, 50) for k in range(3)]
    rows = [(i, "\n".join(" ".join(words(5000 + i, 1)[0] if (k, at) == (i % 3, i) else w for at, w in enumerate(line)) for k, line in enumerate(lines))) for i in range(40)]
    found = drop_recurring_lines(documents(spark, rows)).collect()
    assert len(found) == 40 and all(r.dropped == [] for r in found)


def test_large_groups_of_edited_copies_count_once(spark):
    # Inserted words move a copy's lines out of the template, and each copy has three of them.
    lines = [words(k, 40) for k in range(6)]
    rows = []
    for i in range(600):
        copy = [list(line) for line in lines]
        for k in range(3):
            copy[(i + k) % 6].insert((7 * i + 11 * k) % 40, words(9000 + 3 * i + k, 1)[0])
        rows.append((i, "\n".join(" ".join(line) for line in copy)))
    licence = " ".join(words(800, 9))
    rows += [(1000 + i, f"{' '.join(words(2000 + i, 60))}\n{licence}") for i in range(15)]
    found = drop_recurring_lines(documents(spark, rows)).collect()
    assert len(found) == 615 and all(r.dropped == ([1] if r.doc_id >= 1000 else []) for r in found)


def test_odd_rows_and_empty_table(spark):
    found = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, ODD)).collect()}
    assert found == {i: t or "" for i, t in ODD}
    assert drop_recurring_lines(documents(spark, [])).count() == 0
