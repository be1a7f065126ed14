import os

from corpus_tables import ODD, documents
from pyspark.sql import functions as F

from fleet_health.llm.jobs import document_languages
from fleet_health.llm.language import identify, language_profiles


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert len(found) > 150
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    docs = documents(spark, [(10, "the cat and the hat", "en"), (11, "der hund und die katze", "de"), (12, "no label"), (13, None, "en")])
    profiles = language_profiles(docs)
    assert sorted(profiles) == ["de", "en"]
    found = {r.doc_id: r.f for r in documents(spark, [*ODD, (6, "12 34!"), (7, "the hat")]).select("doc_id", identify(F.col("text"), profiles).alias("f")).collect()}
    assert [found[i].lang for i in (1, 2, 3, 6)] == ["und"] * 4 and found[1].score == 0
    assert found[7].lang == "en"
    assert documents(spark, [(1, "a")]).select(identify(F.col("text"), {}).alias("f")).first().f.lang == "und"
    assert language_profiles(documents(spark, [])) == {}
