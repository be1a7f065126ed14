"""Personal data by pattern, and further identifiers by bootstrapped context.

Exact patterns find e-mail addresses, IP addresses, payment cards and phone numbers; long random-looking
keys serve as a fifth kind of seed.  What stands in front of these seeds gives lexical patterns (the word
and the punctuation before the value).  Patterns and values form a graph that is scored in turns: a
pattern is worth the share of its distinct values that are believed to be of a kind, and an unknown value
is worth its best pattern.  Patterns that stay reliable then mark every value they introduce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_health.llm.storage import stored

# The look-behinds and possessive loops only keep the search linear on long runs; they match the same
# spans as the plain forms.  \G lets an address begin right after the previous one.
LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KEY = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{32,}+"
#: A word, up to four other characters, and a value: digits in groups, or characters with a digit or an @.
GROUP = r"(?:[0-9]++|\([0-9]++\))"
GROUPED = rf"\+?{GROUP}(?:[ .-]?{GROUP})++(?![\p{{L}}_%+@]|-[A-Za-z])"
INTRODUCED = (
    r"(?<![\p{L}_])([\p{L}_]{2,24}+[^\p{L}\p{N}_\r\n]{1,4}?)"
    rf"(?:{GROUPED}|[A-Za-z0-9+](?:[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9._%+@-]*+)"
)
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = ("email", "ip", "card", "phone", "key")
SPAN = "array<struct<kind_no:int,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Luhn's check: every second digit from the right counts double, less nine when above nine."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    weighed = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.aggregate(weighed, F.lit(0), lambda a, d: a + d) % 10 == 0


def _found(text: Column, pattern: str, kind_no: int) -> Column:
    """All matches with their places: the texts between matches tell where each match begins."""
    between = F.transform(F.split(text, pattern, -1), lambda t: F.char_length(t))
    pairs = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.coalesce(F.char_length(pair["value"]), F.lit(0))
        span = F.struct(F.lit(kind_no).alias("kind_no"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(pair["value"].isNull(), state["spans"]).otherwise(F.array_append(state["spans"], span)).alias("spans"))

    return F.aggregate(pairs, empty, step, lambda state: state["spans"])


def _spans(text: Column) -> list[Column]:
    """One array of spans per kind; texts without the kind's typical character are not searched."""
    none = F.array().cast(SPAN)
    digit = text.rlike("[0-9]")
    email = F.when(text.contains("@"), _found(text, EMAIL, 1)).otherwise(none)
    ip = F.when(digit, F.filter(_found(text, IP, 2), lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))).otherwise(none)

    def is_card(span: Column) -> Column:
        digits = _digits(span["value"])
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)

    card = F.when(digit, F.filter(_found(text, CARD, 3), is_card)).otherwise(none)
    phone = F.filter(_found(text, PHONE, 4), lambda s: F.length(_digits(s["value"])).between(9, 15))
    phone = F.when(text.contains("+"), phone).otherwise(none)
    key = F.when(digit, _found(text, KEY, 5)).otherwise(none)
    return [email, ip, card, phone, key]


def _reliable_patterns(mentions: DataFrame, rounds: int, confidence: float, least_seeds: int) -> DataFrame:
    """Score the graph of patterns and values; rows (pattern, kind_no) that stay reliable.

    ``mentions`` has a pattern, a value and the kind of the seed that the value is, or null.
    """
    edges = stored(mentions.groupBy("pattern", "value").agg(F.max("kind_no").alias("kind_no")), "identifier-graph")
    size = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n_values"))
    seeds = edges.where("kind_no is not null").select("pattern", "value", "kind_no", F.lit(1.0).alias("belief"))
    believed = seeds
    for turn in range(rounds):
        scored = believed.groupBy("pattern", "kind_no").agg(
            F.sum("belief").alias("belief"), F.sum((F.col("belief") == 1.0).cast("int")).alias("n_seeds")
        )
        scored = scored.join(size, "pattern").withColumn("worth", F.col("belief") / (F.col("n_values") + 1))
        patterns = stored(scored.where((F.col("n_seeds") >= least_seeds) & (F.col("worth") >= confidence / 2)), "identifier-patterns")
        if turn + 1 < rounds:
            unknown = edges.where("kind_no is null").drop("kind_no")
            values = unknown.join(patterns.select("pattern", "kind_no", "worth"), "pattern")
            values = values.groupBy("value", "kind_no").agg(F.max("worth").alias("belief"))
            believed = seeds.unionByName(unknown.join(values, "value").select("pattern", "value", "kind_no", "belief"))
    best = F.max_by("kind_no", "worth").alias("kind_no")
    return patterns.where(F.col("worth") >= confidence).groupBy("pattern").agg(best)


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    rounds: int = 3, confidence: float = 0.8, least_seeds: int = 5,
) -> DataFrame:
    """Spans of personal data in every document.

    Returns ``doc_id``, ``base`` (spans of the four exact patterns) and ``spans`` (these, the keys, and
    the values that reliable patterns introduce).  A span has ``kind_no`` (its place in ``KINDS``, from 1),
    ``start``, ``end`` (code points, end exclusive) and ``value``; arrays are in order of kind and start.

    A null text has no spans.  Rows that repeat an id are searched each on its own and share what the
    context adds.  An empty table gives an empty result.  Other columns are ignored.
    """
    text = F.coalesce(F.col("body"), F.lit(""))
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("body")).select(
        "doc_id", *[c.alias(kind) for c, kind in zip(_spans(text), KINDS, strict=True)],
        F.when(text.rlike("[0-9@]"), _found(text, INTRODUCED, 0)).otherwise(F.array().cast(SPAN)).alias("introduced"),
    )
    found = stored(
        found.select("doc_id", F.concat(*KINDS[:4]).alias("base"), F.concat(*KINDS).alias("seeds"), "introduced"),
        "identifier-spans",
    )
    mentions = found.select("doc_id", "seeds", F.explode("introduced").alias("span")).select(
        "doc_id", "seeds", "span", F.regexp_extract("span.value", INTRODUCED, 1).alias("pattern")
    )
    start = F.col("span.start") + F.char_length("pattern")
    touching = F.get(F.filter("seeds", lambda s: (s["start"] < F.col("span.end")) & (s["end"] > start)), F.lit(0))
    mentions = mentions.select("doc_id", "span", "pattern", start.alias("start"), touching.alias("seed"))
    # A value that begins inside a seed is a part of it, and the word before it is no context.
    mentions = mentions.where("seed is null or seed.start >= start").select(
        "doc_id", F.lower("pattern").alias("pattern"), "start", F.col("span.end").alias("end"), F.col("seed.kind_no").alias("kind_no"),
        F.coalesce("seed.value", F.substring("span.value", F.char_length("pattern") + 1, F.char_length("span.value"))).alias("value"),
    )
    patterns = _reliable_patterns(mentions.select("pattern", "value", "kind_no"), rounds, confidence, least_seeds)
    added = (
        mentions.where("kind_no is null").drop("kind_no").join(patterns, "pattern")
        .groupBy(F.col("doc_id").alias("added_id"))
        .agg(F.collect_set(F.struct("kind_no", "start", "end", "value")).alias("added"))
    )
    everything = F.concat("seeds", F.coalesce("added", F.array().cast(SPAN)))
    return found.join(added, F.col("doc_id") == F.col("added_id"), "left").select(
        "doc_id", "base", F.array_sort(everything).alias("spans")
    )


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    name = F.lit(list(KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(name, s["kind_no"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
