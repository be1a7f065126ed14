"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of equal blocks of words.  Golden-ratio points, mapped through the cumulative
target weights, say which source fills each position, so every stretch of the schedule is close to
the targets.  The positions of a source are ranked, and each rank takes the next block of the
source's documents, which lie in shuffled order; after the last block the source starts again.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Fractional parts of the golden ratio and of its product with 2 ** 20.
GOLDEN = 0.6180339887498949
GOLDEN_HIGH = 0.607787409740351


def count_words(text: Column) -> Column:
    """Number of words, where only ASCII white space separates; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_targets(sized: DataFrame, weights: tuple[int, ...], volume: float, most_repeats: int) -> DataFrame:
    """One row per source with its size and its target.

    Every source gets words in proportion to its weight, but at most ``most_repeats`` times its size.
    Filling sources in order of size per weight, the level of the unfilled ones is the highest that
    any prefix of filled sources leaves.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    number = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weight = F.element_at(F.lit([float(w) for w in weights]), number.cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_repeats))
    by_fill = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    filled = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * volume
    sources = sources.withColumn("level", (total - filled) / open_weight)
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return sources.select("source", "source_size", target.alias("target"))


def _running_start(df: DataFrame, group: str, part: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Sum of ``value`` over the earlier rows of the group, where ``part`` splits the order into runs.

    Each run is summed by its own task; only one row per run takes part in the running sum of runs.
    """
    runs = df.groupBy(group, part).agg(F.sum(value).alias("run_sum"))
    before = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col(group).alias("run_group"), F.col(part).alias("run_part"),
        F.coalesce(F.sum("run_sum").over(before), F.lit(0)).alias("run_start"),
    )
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("in_run", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(runs, F.col(group).eqNullSafe(F.col("run_group")) & (F.col(part) == F.col("run_part")))
        .withColumn(name, F.col("run_start") + F.col("in_run"))
        .drop("run_group", "run_part", "run_start", "in_run")
    )


def _schedule(sources: list, spark) -> DataFrame:
    """The mix as rows (position, source number, rank of the position within its source)."""
    blocks = [s["n_slots"] for s in sources]
    n = sum(blocks)
    shares = [c / n for c in accumulate(blocks)][:-1] if n else []
    high, low = F.floor(F.col("id") / (1 << 20)), F.col("id") % (1 << 20)
    point = (high * GOLDEN_HIGH) % 1.0 + (low * GOLDEN) % 1.0
    slots = spark.range(n).select(F.col("id").alias("position"), (point % 1.0).alias("point"))
    number = F.size(F.filter(F.lit(shares or [2.0]), lambda share: share <= F.col("point")))
    slots = slots.select("position", number.alias("source_no"), F.floor(F.col("position") / (1 << 16)).alias("part"))
    return _running_start(slots, "source_no", "part", ["position"], F.lit(1), "rank").select("position", "source_no", "rank")


def _pieces(
    docs: DataFrame, id_col: str, text_col: str, source_col: str,
    weights: tuple[int, ...], volume: float, most_repeats: int, block_words: int, seed: int,
) -> DataFrame:
    """Every document cut at block borders, with the positions of the mix that take each piece.

    A piece that several passes over its source take has one row for each; one that none takes has a row
    without a position.
    """
    sized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        count_words(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("shuffled"),
    )
    sized = stored(sized.withColumn("part", F.shiftrightunsigned("shuffled", 52)), "mix-sizes")
    targets = _source_targets(sized, weights, volume, most_repeats)
    whole_passes = F.when(F.col("source_size") > 0, F.floor(F.col("take") / F.col("source_size"))).otherwise(0)
    per_pass = F.ceil(F.col("source_size") / block_words)
    targets = (
        targets.withColumn("take", F.round("target").cast("long"))
        .withColumn("per_pass", per_pass)
        .withColumn("n_slots", whole_passes * per_pass + F.ceil((F.col("take") - whole_passes * F.col("source_size")) / block_words))
    )
    # One row per source: the schedule's weights.
    sources = targets.orderBy(F.col("source").asc_nulls_last()).collect()
    numbered = docs.sparkSession.createDataFrame(
        [(i, *r) for i, r in enumerate(sources)], "source_no int, source string, source_size long, target double, take long, per_pass long, n_slots long"
    )
    slots = _schedule(sources, docs.sparkSession)

    # The points give a source its share within a few positions; ranks left over close the schedule.
    given = slots.groupBy("source_no").agg(F.count(F.lit(1)).alias("given"))
    missing = numbered.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0)))
    missing = missing.where("given < n_slots").select("source_no", "given", F.explode(F.sequence("given", F.col("n_slots") - 1)).alias("rank"))
    closing = F.lit(sum(s["n_slots"] for s in sources)) + (F.col("rank") - F.col("given")) * len(sources) + F.col("source_no")
    start = F.col("pass_no") * F.col("source_size") + F.col("block") * block_words
    used = (
        slots.select("position", "source_no", "rank").unionByName(missing.select(closing.alias("position"), "source_no", "rank"))
        .join(numbered, "source_no").where("rank < n_slots")
        .withColumn("pass_no", F.floor(F.col("rank") / F.col("per_pass")))
        .withColumn("block", F.col("rank") % F.col("per_pass"))
        .select("source_no", "block", "pass_no", "position", F.least(F.lit(block_words), F.col("take") - start).alias("words"))
    )

    lines = _running_start(sized, "source", "part", ["shuffled", "doc_id", "size"], F.col("size"), "start")
    lines = lines.join(
        numbered.select("source_no", F.col("source").alias("name"), "source_size", "target"), F.col("source").eqNullSafe(F.col("name"))
    ).select("doc_id", "size", "source_no", "source_size", "target", "start")
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    # A document without words has one piece, which no position takes.
    blocks = F.when(F.col("size") > 0, F.sequence(first, last)).otherwise(F.array(F.lit(-1).cast("long")))
    pieces = lines.withColumn("block", F.explode(blocks))
    begin = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    end = F.least(F.col("start") + F.col("size") - F.col("block") * block_words, F.lit(block_words))
    overlap = F.greatest(F.least(end, F.coalesce("words", F.lit(0))) - begin, F.lit(0))
    return pieces.join(used, ["source_no", "block"], "left").select(
        "doc_id", "size", "source_no", "source_size", "target", "start", "pass_no",
        F.when(overlap > 0, F.col("position")).alias("position"),
        (F.col("block") * block_words + begin - F.col("start")).alias("first_word"),
        overlap.alias("n_words"),
    )


def mix_schedule(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    volume: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 64,
    seed: int = 17,
) -> DataFrame:
    """The mix itself: which words of which document stand at each position.

    Returns ``position`` (ascending, with gaps), ``pass_no`` (how often the source was used up before),
    ``doc_id``, ``first_word`` (from 0) and ``n_words``.  A position holds up to ``block_words`` words of one
    source, from one document or several.  Odd rows are treated as in ``mix_sources``.
    """
    pieces = _pieces(docs, id_col, text_col, source_col, weights, volume, most_repeats, block_words, seed)
    return pieces.where("position is not null").select("position", "pass_no", "doc_id", "first_word", "n_words")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    volume: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 64,
    seed: int = 17,
) -> DataFrame:
    """How many words of every document the mix takes, and where it first does.

    Sources in code-point order (null last) weigh ``weights``, repeated as needed, and share ``volume``
    times all words; none is asked for more than ``most_repeats`` times its own words.  Returns
    ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``first_position`` in the schedule.

    Documents without words take no part (``taken`` is 0, no position).  Rows that repeat an id count as
    documents of their own.  An empty table gives an empty result.  Other columns are ignored.
    """
    pieces = _pieces(docs, id_col, text_col, source_col, weights, volume, most_repeats, block_words, seed)
    taken = pieces.groupBy("doc_id", "size", "source_size", "target", "source_no", "start").agg(
        F.sum("n_words").alias("taken"), F.min("position").alias("first_position")
    )
    return taken.select("doc_id", "size", "source_size", "target", "taken", "first_position")


def first_words(text: Column, n: Column) -> Column:
    """The text up to its ``n``-th word, which must not be its last."""
    space = r"[\x20\x09-\x0D]+"
    opening = F.when(text.rlike(f"^{space}"), 1).otherwise(0)
    rest = F.element_at(F.split(text, F.lit(space), (n + opening + 1).cast("int")), -1)
    return F.regexp_replace(F.left(text, F.char_length(text) - F.char_length(rest)), f"{space}$", "")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents in the order of the mix, with the columns of ``docs``.

    Each pass over a source gives its documents once, at the first position that takes them.  The document
    at which the last pass ends is cut there, so it holds only the words taken.  The rows lie in ascending
    partitions, sorted.  Documents without words are left out.  Rows that repeat an id share the words taken
    from all of them.
    """
    schedule = mix_schedule(docs, id_col, text_col, **options)
    plan = schedule.groupBy("doc_id", "pass_no").agg(F.min("position").alias("position"), F.sum("n_words").alias("n_words"))
    plan = stored(plan, "mix-plan")
    positions = (plan.agg(F.max("position")).first()[0] or 0) + 1
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"))
    text = F.col("document")[text_col]
    placed = whole.join(plan, F.col("id").eqNullSafe(F.col("doc_id")))
    placed = placed.repartitionById(partitions, F.floor(F.col("position") * partitions / positions).cast("int"))
    taken = F.when(F.col("n_words") < count_words(text), first_words(text, F.col("n_words"))).otherwise(text)
    return placed.sortWithinPartitions("position", "id").select(
        *[(taken if c == text_col else F.col("document")[c]).alias(c) for c in docs.columns]
    )
