from corpus_tables import ODD, documents, prose

from fleet_health.llm.decontamination import find_leaks


def leaks(spark, rows, items, **options):
    items = spark.createDataFrame(items, "item_id long, text string")
    return {r.doc_id: [leak.item_id for leak in r.leaks] for r in find_leaks(documents(spark, rows), items, **options).collect()}


def test_whole_items_are_found_anywhere(spark):
    items = [(i, f"{' '.join(prose(i, 12 + i % 20))}? {' '.join(prose(500 + i, 6))}.") for i in range(80)]
    question, answer = items[7][1].split("? ")
    rows = [
        *ODD,
        (10, f"{' '.join(prose(1000, 333))} {items[3][1].upper()} {' '.join(prose(1001, 5000))} {items[50][1]}"),
        (11, f"{question}? {' '.join(prose(1002, 6))}"),  # the question with another answer
        (12, answer),
        (13, " ".join(prose(1003, 400))),
    ]
    expected = {1: [], 2: [], 3: [], 4: [], 5: [], 10: [3, 50], 11: [], 12: [], 13: []}
    assert leaks(spark, rows, items) == expected
    assert leaks(spark, rows, items, index_bytes=2000) | {10: [3, 50]} == expected  # several index parts


def test_odd_items_and_empty_tables(spark):
    assert leaks(spark, [(1, "a b c")], [(1, None), (2, ""), (3, "a b c"), (4, "a b c")]) == {1: [3, 4]}
    assert leaks(spark, [(1, "a b c")], []) == {1: []}
    assert leaks(spark, [], [(1, "a")]) == {}


def test_an_unrelated_long_item_changes_nothing(spark):
    items = [(i, f"{' '.join(prose(i, 20))}? {' '.join(prose(500 + i, 6))}.") for i in range(30)]
    question, answer = items[4][1].split("? ")
    rows = [(1, items[9][1]), (2, f"{question} {' '.join(prose(1000, 300))} {answer}")]
    alone = leaks(spark, rows, items)
    assert alone == {1: [9], 2: []}
    assert leaks(spark, rows, [*items, (99, " ".join(prose(2000, 900)))]) == alone
