import zlib

from corpus_tables import ODD, documents

from fleet_health.llm.sharding import shard_documents


def test_shards_are_balanced_gapless_and_complete(spark):
    # A third of all rows is one text, more than any shard holds.
    rows = [(i, "copy " * 20 if i % 3 == 0 else f"text {i} " * (5 + i % 17)) for i in range(3000)]
    found = shard_documents(documents(spark, rows), n_shards=6).collect()
    assert sorted(r.doc_id for r in found) == list(range(3000))
    texts = dict(rows)
    assert all(r.text == texts[r.doc_id] for r in found)
    assert all(r.size == len(texts[r.doc_id]) + 8 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in found)
    sizes = [sum(r.size for r in found if r.shard == s) for s in range(6)]
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 6
    for shard in range(6):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_odd_and_repeated_rows(spark):
    found = shard_documents(documents(spark, [*ODD, (4, "word"), (None, "word")]), n_shards=3).collect()
    assert len(found) == 7
    assert all(0 <= r.shard < 3 for r in found)
    assert len({(r.shard, r.slot) for r in found}) == 7
    assert next(r.size for r in found if r.doc_id == 1) == 8


def test_empty_table(spark):
    assert shard_documents(documents(spark, []), n_shards=3).count() == 0


def test_columns_with_the_names_of_results_are_replaced(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(50)]).selectExpr("*", "'x' AS shard", "'x' AS Size", "'kept' AS piece")
    found = shard_documents(docs, n_shards=2).collect()
    assert {r.shard for r in found} == {0, 1} and {r.piece for r in found} == {"kept"} and all(r["size"] > 8 for r in found)
