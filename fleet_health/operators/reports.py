"""Incident reports: labels, evidence, recommended tests, confidence and briefs.

Every report field is a column expression over one incident row (arrays of
structs for the nested parts), so reports for all incidents are built in one
projection; the only join attaches each incident's k nearest cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_health.functions.columns import clip, round_half_even, status_label, type_label, type_tokens

# Evidence fields, in report order: (source column, sentence pattern, decimal places).
EVIDENCE_FIELDS = (
    ("min_voltage_v", "Minimum voltage reached %s V", 2),
    ("max_temperature_c", "Peak temperature reached %s C", 2),
    ("max_abs_current_a", "Peak absolute current reached %s A", 2),
    ("duration_s", "The window lasted %s s", 0),
    ("sample_count", "The window holds %s samples", 0),
)

# Follow-up test codes: always the reference cycle first, then one per type present, in this order.
REFERENCE_TEST = "reference_cycle"
TEST_ORDER = ("low_voltage", "high_temperature", "high_current", "high_voltage")
TEST_TEXT = {
    "reference_cycle": "Run a reference capacity cycle to confirm the asset's present capacity.",
    "low_voltage": "Check cell balance and the low-voltage cut-off under load.",
    "high_temperature": "Inspect cooling and thermal contacts, then repeat the cycle under observation.",
    "high_current": "Review the load profile and current sensor calibration.",
    "high_voltage": "Verify the charger set point and the voltage sensor.",
}

PROCESSED_SOURCE = "processed"


def _format(value: Column, places: int) -> Column:
    return F.format_string(f"%.{places}f", round_half_even(value.cast("double"), places))


def evidence_items(fields: tuple = EVIDENCE_FIELDS) -> Column:
    """Array of (text, source_field, value, grounded) for the non-NULL evidence fields, in order."""
    items = [
        F.when(
            F.col(col).isNotNull(),
            F.struct(
                F.format_string(text, _format(F.col(col), places)).alias("text"),
                F.lit(col).alias("source_field"),
                F.col(col).cast("double").alias("value"),
                F.lit(True).alias("grounded"),
            ),
        )
        for col, text, places in fields
    ]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def grounding_of(items: Column) -> Column:
    """Share of items that are grounded with a source field and a value; 0 with no items."""
    good = F.size(
        F.filter(
            items,
            lambda x: x["grounded"] & x["source_field"].isNotNull() & (x["source_field"] != "") & x["value"].isNotNull(),
        )
    )
    return F.when(F.size(items) == 0, F.lit(0.0)).otherwise(good / F.size(items))


def recommended_tests(types: Column) -> Column:
    tokens = type_tokens(types)
    codes = [F.lit(REFERENCE_TEST)] + [F.when(F.array_contains(tokens, t), F.lit(t)) for t in TEST_ORDER]
    return F.filter(F.array(*codes), lambda x: x.isNotNull())


def distinct_incidents(incidents: DataFrame) -> DataFrame:
    return incidents.dropDuplicates()


def incident_evidence(incidents: DataFrame) -> DataFrame:
    """One row per (window, evidence position)."""
    with_items = distinct_incidents(incidents).select("window_id", evidence_items().alias("items"))
    return with_items.select("window_id", F.posexplode("items").alias("pos", "item")).select(
        "window_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("item.source_field").alias("source_field"),
        F.col("item.value").alias("value"),
        F.col("item.grounded").alias("grounded"),
        F.col("item.text").alias("text"),
    )


def recommended_tests_table(incidents: DataFrame) -> DataFrame:
    tests = recommended_tests(F.col("incident_types"))
    return distinct_incidents(incidents).select(
        "window_id", tests.alias("tests"), F.size(tests).cast("int").alias("test_count")
    )


def grounding_coverage(incidents: DataFrame) -> DataFrame:
    """Per window the grounded share of its evidence; a final ``ALL`` row holds the mean."""
    per_window = distinct_incidents(incidents).select(
        "window_id", grounding_of(evidence_items()).alias("grounding_coverage")
    )
    overall = per_window.agg(
        F.lit("ALL").alias("window_id"), F.coalesce(F.avg("grounding_coverage"), F.lit(0.0)).alias("grounding_coverage")
    )
    return per_window.unionByName(overall)


def neighbour_lists(neighbours: DataFrame, limit: int = 3) -> DataFrame:
    """Per query, its first ``limit`` cases in rank order (ids and distances)."""
    kept = neighbours.where(F.col("rank") <= limit)
    return kept.groupBy("query_window_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "case_window_id", "distance"))).alias("_cases")
    ).select(
        F.col("query_window_id").alias("window_id"),
        F.transform("_cases", lambda c: c["case_window_id"]).alias("similar_window_ids"),
        F.transform("_cases", lambda c: c["distance"]).alias("_distances"),
    )


def confidence_parts(distances: Column, grounded_share: Column, data_source: str) -> dict[str, Column]:
    """Similarity from the mean of the first three distances, and the clipped confidence."""
    first = F.slice(F.coalesce(distances, F.array().cast("array<double>")), 1, 3)
    n = F.size(first)
    mean = F.aggregate(first, F.lit(0.0), lambda acc, x: acc + x) / n
    similarity = F.when(n == 0, F.lit(0.2)).otherwise(F.greatest(F.lit(0.0), F.lit(1.0) - mean / F.lit(3.0)))
    source = 0.6 if data_source == PROCESSED_SOURCE else 0.4
    raw = F.lit(0.25) + F.lit(0.35) * grounded_share + F.lit(0.25) * similarity + F.lit(0.15 * source)
    return {"similarity": similarity, "confidence_score": round_half_even(clip(raw, 0.05, 0.95), 2)}


def report_confidence(incidents: DataFrame, neighbours: DataFrame, data_source: str = PROCESSED_SOURCE) -> DataFrame:
    base = distinct_incidents(incidents).select("window_id", grounding_of(evidence_items()).alias("grounded_share"))
    joined = base.join(neighbour_lists(neighbours), "window_id", "left")
    parts = confidence_parts(F.col("_distances"), F.col("grounded_share"), data_source)
    return joined.select("window_id", "grounded_share", parts["similarity"].alias("similarity"),
                         parts["confidence_score"].alias("confidence_score"))


def summary_text() -> Column:
    return F.format_string(
        "%s cycle %d: %s, severity %.3f over %s samples",
        F.col("asset_id"),
        F.col("cycle_id"),
        type_label(type_tokens(F.col("incident_types"))),
        F.col("severity_score"),
        F.coalesce(F.col("sample_count").cast("string"), F.lit("an unknown number of")),
    )


def incident_reports(incidents: DataFrame, neighbours: DataFrame, data_source: str = PROCESSED_SOURCE) -> DataFrame:
    """One structured report per incident, with nested evidence and similar cases."""
    base = distinct_incidents(incidents).select(
        "*", evidence_items().alias("evidence"), recommended_tests(F.col("incident_types")).alias("recommended_tests")
    )
    joined = base.join(neighbour_lists(neighbours), "window_id", "left")
    similar = F.coalesce(F.col("similar_window_ids"), F.array().cast("array<string>"))
    grounding = grounding_of(F.col("evidence"))
    parts = confidence_parts(F.col("_distances"), grounding, data_source)
    caveats = F.lit(1) + F.lit(0 if data_source == PROCESSED_SOURCE else 1) + F.when(F.size(similar) == 0, 1).otherwise(0)
    caveat_text = F.filter(
        F.array(
            F.lit("Findings come from rule thresholds on cycle summaries, not from a teardown."),
            F.lit(None if data_source == PROCESSED_SOURCE else "The data did not come from processed telemetry.").cast("string"),
            F.when(F.size(similar) == 0, F.lit("No similar past incident was found.")),
        ),
        lambda x: x.isNotNull(),
    )
    return joined.select(
        F.concat_ws("-", F.col("asset_id"), F.col("cycle_id").cast("string"), F.lit("incident")).alias("report_id"),
        "window_id",
        "asset_id",
        "cycle_id",
        type_tokens(F.col("incident_types")).alias("incident_types"),
        summary_text().alias("summary"),
        "evidence",
        F.size("evidence").cast("int").alias("evidence_count"),
        similar.alias("similar_window_ids"),
        F.coalesce(F.col("_distances"), F.array().cast("array<double>")).alias("similar_distances"),
        "recommended_tests",
        parts["confidence_score"].alias("confidence_score"),
        caveats.cast("int").alias("caveat_count"),
        caveat_text.alias("confidence_caveats"),
        grounding.alias("grounding_coverage"),
    )


REPORT_COLUMNS = [
    "report_id", "window_id", "asset_id", "cycle_id", "incident_types", "summary", "evidence_count",
    "similar_window_ids", "recommended_tests", "confidence_score", "caveat_count", "grounding_coverage",
]


def incident_labels(incidents: DataFrame, timeline: DataFrame) -> DataFrame:
    """Display labels of every distinct incident type list and status text."""
    types = incidents.select(F.col("incident_types").alias("raw_value")).distinct().select(
        F.lit("types").alias("kind"), "raw_value", type_label(type_tokens(F.col("raw_value"))).alias("label")
    )
    statuses = timeline.select(F.col("status").alias("raw_value")).distinct().select(
        F.lit("status").alias("kind"), "raw_value", status_label(F.col("raw_value")).alias("label")
    )
    return types.unionByName(statuses)


def report_priority(incidents: DataFrame) -> DataFrame:
    """Per asset, the incident most worth a report (later cycle, then window id, break ties)."""
    types = F.col("incident_types")
    both_voltages = types.contains("low_voltage") & types.contains("high_voltage")
    priority = (
        F.coalesce(F.col("severity_score"), F.lit(0.0))
        + F.coalesce(F.col("max_temperature_c"), F.lit(0.0)) / F.lit(20.0)
        + F.coalesce(F.col("max_abs_current_a"), F.lit(0.0)) / F.lit(10.0)
        - F.when(F.coalesce(both_voltages, F.lit(False)), F.lit(2.0)).otherwise(F.lit(0.0))
    )
    scored = distinct_incidents(incidents).withColumn("priority", priority)
    best = F.max_by(
        F.struct("window_id", "cycle_id", "priority"),
        F.struct(F.col("priority"), F.col("cycle_id"), F.col("window_id")),
    )
    return scored.groupBy("asset_id").agg(best.alias("_b")).select(
        "asset_id", F.col("_b.window_id").alias("window_id"), F.col("_b.cycle_id").alias("cycle_id"),
        F.col("_b.priority").alias("priority"),
    )


def report_incident_lookup(reports: DataFrame, incidents: DataFrame) -> DataFrame:
    """For each report, the most severe recorded incident at its asset and cycle (ties by window id)."""
    best = incidents.groupBy("asset_id", "cycle_id").agg(
        F.min_by(
            F.struct("window_id", "severity_score", "incident_types"),
            F.struct((-F.col("severity_score")).alias("s"), F.col("window_id").alias("w")),
        ).alias("_m")
    )
    return reports.join(best, ["asset_id", "cycle_id"], "left").select(
        "asset_id",
        F.col("window_id").alias("report_window_id"),
        F.col("_m.window_id").alias("match_window_id"),
        F.col("_m.severity_score").alias("match_severity"),
        F.col("_m.incident_types").alias("match_types"),
    )


SNAPSHOT = {
    "Minimum voltage": ("min_voltage_v", "V"),
    "Peak temperature": ("max_temperature_c", "C"),
    "Peak absolute current": ("max_abs_current_a", "A"),
}


def incident_briefs(reports: DataFrame, incidents: DataFrame, metrics: dict[str, float] | None = None) -> DataFrame:
    """A Markdown brief per report: identity, summary, evidence, tests, telemetry, similar cases and run metrics."""
    metrics = metrics or {}
    logged = distinct_incidents(incidents).select("window_id", *[column for column, _ in SNAPSHOT.values()])
    reports = reports.join(logged, "window_id", "left")
    readings = [
        F.concat(F.lit(f"- {label}: "), F.when(F.col(column).isNull(), "not recorded").otherwise(F.format_string(f"%.2f {unit}", column)))
        for label, (column, unit) in SNAPSHOT.items()
    ]
    placeholder = F.lit("- none recorded")
    evidence = F.when(F.size("evidence") == 0, placeholder).otherwise(
        F.array_join(F.transform("evidence", lambda e: F.concat(F.lit("- "), e["text"])), "\n")
    )
    tests = F.array_join(
        F.transform("recommended_tests", lambda t: F.concat(F.lit("- "), t)), "\n"
    )
    cases = F.when(F.size("similar_window_ids") == 0, placeholder).otherwise(
        F.array_join(F.transform("similar_window_ids", lambda w: F.concat(F.lit("- "), w)), "\n")
    )
    metric_lines = "\n".join(f"- {k}: {v}" for k, v in sorted(metrics.items())) or "- none recorded"
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("# Incident "), F.col("report_id")),
        F.concat(F.lit("Asset "), F.col("asset_id"), F.lit(", cycle "), F.col("cycle_id").cast("string")),
        F.lit(""),
        F.col("summary"),
        F.lit(""),
        F.lit("## Evidence"),
        evidence,
        F.lit(""),
        F.lit("## Recommended diagnostics"),
        tests,
        F.lit(""),
        F.lit("## Telemetry snapshot"),
        *readings,
        F.lit(""),
        F.lit("## Similar past incidents"),
        cases,
        F.lit(""),
        F.concat(F.lit("Confidence "), F.format_string("%.2f", F.col("confidence_score"))),
        F.lit(""),
        F.lit("## Run metrics"),
        F.lit(metric_lines),
    )
    return reports.select("report_id", "window_id", "asset_id", "cycle_id", text.alias("brief"))
