"""Corpus jobs: each reads a folder's tables and returns one operator's result for every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_health.llm.decontamination import find_leaks
from fleet_health.llm.exact_dedup import exact_duplicates
from fleet_health.llm.language import identify, language_profiles
from fleet_health.llm.line_templates import drop_recurring_lines
from fleet_health.llm.main_text import main_text
from fleet_health.llm.mixing import mix_sources
from fleet_health.llm.ngram_join import near_duplicates
from fleet_health.llm.personal_data import find_personal_data, span_list
from fleet_health.llm.sharding import shard_documents
from fleet_health.llm.storage import read_corpus, stored
from fleet_health.llm.toxicity import fit_toxicity, toxicity
from fleet_health.llm.vector_codes import codebooks_digest, vector_codes, with_label_error
from fleet_health.llm.web_archive import read_archives, write_archives


def _fold(folds: int) -> Column:
    """A document's fold by the CRC of its id, for keeping test documents out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from two of three folds."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs.where(_fold(3) != 1), read_corpus(spark, folder, "labels").select("doc_id", "toxic"))
    found = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"), "found.passages"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_corpus(spark, folder, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items: one row per document and item."""
    leaks = find_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates(read_corpus(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learned from four of five folds."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language_profiles(docs.where(_fold(5) != 0))
    found = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return mix_sources(read_corpus(spark, folder, "documents"))


def _spans_of_kind(spans: Column, kind_no: int) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind_no"] == kind_no)).cast("long")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact patterns, and all spans."""
    found = find_personal_data(read_corpus(spark, folder, "documents"))
    counts = [_spans_of_kind(F.col("base"), no).alias(f"n_{kind}") for no, kind in enumerate(("email", "ip", "card", "phone"), 1)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_corpus(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, written as one folder a shard; returns where each one is."""
    documents = read_corpus(spark, folder, "documents").select("doc_id", "text")
    placed = stored(shard_documents(documents, n_shards=24), "shards", folders=("shard",))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts, and which one stays."""
    return exact_duplicates(read_corpus(spark, folder, "documents"), digest_all=True)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The product code of every embedding, with the error it leaves, by row and by label."""
    codes, codebooks = vector_codes(read_corpus(spark, folder, "embeddings"))
    errors = with_label_error(stored(codes, "vector-codes"))
    whole = [F.col(name).cast("long").alias(name) for name in ("error", "label_error")]
    return errors.select("vec_id", "code", *whole, F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What archives of all web pages hold: equal pages are stored once and referred to."""
    records = read_archives(write_archives(read_corpus(spark, folder, "pages")), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
