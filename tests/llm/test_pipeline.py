import corpus_tables
from corpus_tables import documents

import corpus_pipeline


def prose(seed: int, n: int) -> list[str]:
    """Made-up words of letters only."""
    return [w.translate(str.maketrans("0123456789", "abcdefghij")) for w in corpus_tables.prose(seed, n)]


def corpus(spark, folder, rows, items, toxic):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(toxic, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    # Invented texts: "vile" and "scum" stand for abuse.
    texts = {i: " ".join(prose(i, 60)) for i in range(120)}
    item = " ".join(prose(900, 20)) + "? " + " ".join(prose(901, 6)) + "."
    bad = {i: f"{texts[i]} vile scum vile scum vile scum" for i in range(0, 40)}
    copies = {200 + i: texts[100 + i] + " end" for i in range(5)}
    leaks = {300: f"{' '.join(prose(300, 50))} {item} {' '.join(prose(301, 50))}"}
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in (texts | bad | copies | leaks).items()]
    folder = corpus(spark, tmp_path, [*rows, (400, None, None, None), (401, "", "en", "a")], [(1, item)], [(i, int(i in bad)) for i in texts])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns if name != "shards" else {*docs.columns, "slot"} <= {*after.columns}, name
        docs = after.cache()
        kept.append({r.doc_id for r in docs.collect()})
    clean = set(range(40, 120))
    assert kept[0] == clean | {*copies, *leaks, 400, 401}
    assert kept[1] == clean | {*leaks, 400, 401}
    assert kept[2] == clean | {400, 401}
    assert kept[3] <= clean and len(kept[3]) > 60
    assert kept[4] == kept[3]
    rows = docs.collect()
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) and all((texts | copies)[r.doc_id].startswith(r.text) for r in rows)


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path, [], [], [])).count() == 0
