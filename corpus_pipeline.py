"""Prepare a corpus for training: from raw documents to balanced shards.

Toxic documents go first, then near duplicates and documents with leaked benchmark items; what is left is
mixed to target weights and put into shards.  Every stage is written as Parquet and read back, so a run
can be resumed or checked after any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.llm.decontamination import leak_finder
from fleet_health.llm.membership import without_keys
from fleet_health.llm.mixing import mixed_documents
from fleet_health.llm.ngram_join import near_duplicates
from fleet_health.llm.sharding import shard_documents
from fleet_health.llm.storage import read_corpus, stored
from fleet_health.llm.toxicity import fit_toxicity, toxicity

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity model, learned from the folder's labels, does not reject."""
    model = fit_toxicity(docs.select("doc_id", "text"), read_corpus(spark, folder, "labels").select("doc_id", "toxic"))
    return docs.where(toxicity(F.col("text"), model)["score"] < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id."""
    groups = near_duplicates(docs)
    dropped = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")), "dropped-duplicates")
    return without_keys(docs, "doc_id", dropped, "dropped_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that contain no item of the folder's benchmark."""
    leaks = leak_finder(read_corpus(spark, folder, "benchmark"))
    return docs.where(F.size(leaks(F.col("text"))) == 0)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the source mix takes, in its order; one taken twice is there twice."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document of the mix, whole, with its shard and slot."""
    return shard_documents(docs, n_shards=24)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
