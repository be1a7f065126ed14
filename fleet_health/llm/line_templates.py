"""Drop recurring lines by a fixed-depth template tree.

A line's place in the tree is its number of words and its leading words, with words that hold a digit
generalised.  Only in branches that many documents use are the lines looked at word by word: the words that
most documents have at their positions make the template, and all other positions are variable fields, also
where a field has a few common values.  Short lines are templates as they are.  Lines whose template recurs
in enough documents are dropped, wherever they stand.  A document and its near duplicates count
once, so that copied articles keep their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_health.llm.membership import keep_possible_matches, key_bitmap
from fleet_health.llm.near_copies import near_copies
from fleet_health.llm.storage import stored


def _is_variable(word: Column) -> Column:
    """Words that hold a digit are fields, never part of a template."""
    return word.rlike("[0-9]")


def _documents_per_template(docs: DataFrame, text_col: str, templates: DataFrame, least_places: int) -> DataFrame:
    """Templates of at least ``least_places`` documents, where near duplicates count as one document.

    Only texts with a template that recurs in enough different texts are compared with each other.
    """
    holders = stored(templates.select("template", "copy").distinct(), "line-holders")
    likely = holders.groupBy("template").count().where(F.col("count") >= least_places)
    holders = stored(holders.join(stored(likely.select("template"), "line-likely"), "template"), "line-likely-holders")
    texts = docs.select(_copy_of(text_col).alias("copy"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = keep_possible_matches(texts, F.col("copy"), stored(key_bitmap(holders, "copy"), "line-holder-bits"))
    groups = near_copies(texts, "copy")
    counted = holders.join(groups, holders["copy"] == groups["node"], "left").select("template", F.coalesce("root", "copy").alias("text_group"))
    counted = counted.distinct().groupBy("template").count()
    return counted.where(F.col("count") >= least_places).select("template")


def _copy_of(text_col: str) -> Column:
    """Equal for equal texts."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    depth: int = 3, least_words: int = 4, least_places: int = 10, least_fixed: float = 0.6,
) -> DataFrame:
    """The lines whose template recurs: ``doc_id``, ``line_no`` (from 0), ``template`` (a hash).

    A template recurs when it stands in ``least_places`` documents.  Lines of fewer than ``least_words`` words
    have no fields and recur only as a whole; those without a letter, such as blank lines and brackets, are kept.
    ``least_fixed`` is the share of a template's words that must be fixed.
    """
    body = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    lines = docs.select(F.col(id_col).alias("doc_id"), _copy_of(text_col).alias("copy"), F.posexplode(body).alias("line_no", "line"))
    lines = lines.select("doc_id", "line_no", "copy", F.split("line", " ", -1).alias("words"))
    short = lines.where((F.size("words") < least_words) & F.exists("words", lambda w: w.rlike(r"\p{L}")))
    short = short.select("doc_id", "line_no", "copy", F.xxhash64("words").alias("template"))
    lines = lines.where(F.size("words") >= least_words)
    lines = lines.withColumn("branch", F.xxhash64(F.size("words"), F.transform(F.slice("words", 1, depth), lambda w: F.when(~_is_variable(w), w))))

    holders = lines.select("branch", "copy").distinct()
    busy = stored(holders.groupBy("branch").count().where(F.col("count") >= least_places).select("branch"), "line-branches")
    lines = keep_possible_matches(lines, F.col("branch"), stored(key_bitmap(busy, "branch"), "line-branch-bits"))
    lines = lines.withColumn("words", F.transform("words", lambda w: F.when(~_is_variable(w), F.xxhash64(w))))
    lines = stored(lines.join(busy, "branch"), "line-candidates")

    tokens = lines.select("branch", "copy", F.posexplode("words").alias("at", "word"))
    fixed = tokens.distinct().groupBy("branch", "at", "word").count().where(F.col("count") >= least_places)
    tokens = lines.select(
        "doc_id", "line_no", "branch", "copy", F.size("words").alias("n_words"),
        F.posexplode("words").alias("at", "word"),
    )
    fixed = stored(fixed.select("branch", "at", "word", F.col("count").alias("documents")), "line-fields")
    kept = tokens.join(fixed, ["branch", "at", "word"])
    # A field's value is in fewer documents than the fixed words around it, so the most frequent words,
    # as many as a template needs, are the same in all lines of a template.
    ranked = F.sort_array(F.collect_set(F.struct("documents", "at", "word")), asc=False)
    kept = kept.groupBy("doc_id", "line_no", "branch", "copy", "n_words").agg(ranked.alias("ranked"))
    needed = F.greatest(F.ceil(F.col("n_words") * least_fixed), F.lit(1)).cast("int")
    kept = kept.withColumn("least", F.get("ranked", needed - 1)["documents"]).where("least is not null")
    words = F.transform(F.filter("ranked", lambda w: w["documents"] >= F.col("least")), lambda w: F.struct(w["at"], w["word"]))
    long = kept.select("doc_id", "line_no", "copy", F.xxhash64("branch", F.array_sort(words)).alias("template"))
    templates = stored(long.unionByName(short), "line-templates")
    recurring = stored(_documents_per_template(docs, text_col, templates, least_places), "line-recurring")
    return templates.join(recurring, "template").select("doc_id", "line_no", "template")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Every document without its recurring lines: ``doc_id``, ``n_lines``, ``dropped`` (line numbers), ``text``.

    A null text counts as an empty one, which has one empty line.  Rows that repeat an id lose the lines
    that any of them loses.  An empty table gives an empty result.  Other columns are ignored.
    """
    dropped = recurring_lines(docs, id_col, text_col, **options).groupBy(F.col("doc_id").alias("dropped_id")).agg(
        F.array_sort(F.collect_set("line_no")).alias("dropped")
    )
    body = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    joined = body.join(dropped, F.col("doc_id") == F.col("dropped_id"), "left")
    joined = joined.withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    left = F.filter(F.split("body", "\n"), lambda line, i: ~F.array_contains("dropped", i))
    text = F.when(F.size("dropped") == 0, F.col("body")).otherwise(F.array_join(left, "\n"))
    return joined.select("doc_id", F.size(F.split("body", "\n")).alias("n_lines"), "dropped", text.alias("text"))
