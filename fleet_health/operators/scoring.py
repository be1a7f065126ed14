"""Scores and alerts: normalization, quantile thresholds, imputation and feature signals.

Fleet-wide statistics (minimum, maximum, quantiles, medians) are fitted by
aggregates whose buffers stay bounded (exact quantiles narrow a histogram, see
``quantiles``).  Each is fitted once into a small frozen record, the way an MLlib
model holds its fitted values, and applied as literals, so scoring a table is
a plain projection with no join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleet_health.functions.columns import clip, round_half_even
from fleet_health.operators.quantiles import exact_medians, exact_quantile
from fleet_health.schemas import MODEL_FEATURES

INSPECT = "inspect soon"
MONITOR = "monitor"
ALERT_QUANTILE = 0.8
HOLDOUT_ALERT_QUANTILE = 0.85


def rule_raw_score(frame: DataFrame) -> Column:
    """Model-free anomaly score: peak temperature plus peak absolute current."""
    return F.col("temperature_max_c") + F.col("current_abs_max_a")


@dataclass(frozen=True)
class ScoreRange:
    """Fitted minimum and maximum of raw scores."""

    low: float | None
    high: float | None

    @property
    def degenerate(self) -> bool:
        if self.low is None or self.high is None:
            return True
        return abs(self.high - self.low) <= 1e-8 + 1e-5 * abs(self.low)


def fit_score_range(frame: DataFrame, column: str = "raw_score") -> ScoreRange:
    row = frame.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return ScoreRange(row["lo"], row["hi"])


def normalize(raw: Column, score_range: ScoreRange, clip_unit: bool = False) -> Column:
    """(raw - min) / (max - min), all 0 when max is close to min; NULL stays NULL."""
    if score_range.degenerate:
        return F.when(raw.isNotNull(), F.lit(0.0))
    scaled = (raw - F.lit(score_range.low)) / F.lit(score_range.high - score_range.low)
    return clip(scaled, 0.0, 1.0) if clip_unit else scaled


def normalize_scores(frame: DataFrame, raw_column: str = "raw_score", score_range: ScoreRange | None = None) -> DataFrame:
    """Add ``anomaly_score`` scaled to [0, 1] by the fleet's minimum and maximum raw score."""
    fitted = score_range or fit_score_range(frame, raw_column)
    return frame.withColumn("anomaly_score", normalize(F.col(raw_column), fitted, clip_unit=score_range is not None))


def fit_quantile(frame: DataFrame, column: str, q: float, approx_accuracy: int | None = None) -> float | None:
    """Quantile of the non-NULL values: exact with linear interpolation, or approximate."""
    if approx_accuracy:
        return frame.agg(F.percentile_approx(column, q, approx_accuracy).alias("q")).first()["q"]
    return exact_quantile(frame, column, q)


def alert_columns(score: Column, threshold: float | None) -> dict[str, Column]:
    alert = F.coalesce(score >= F.lit(threshold), F.lit(False)) if threshold is not None else F.lit(False)
    return {"predicted_alert": alert, "status": F.when(alert, F.lit(INSPECT)).otherwise(F.lit(MONITOR))}


def quantile_alerts(frame: DataFrame, q: float = ALERT_QUANTILE, score_column: str = "anomaly_score") -> DataFrame:
    """Alert when the score reaches the fleet's q quantile; the threshold is repeated per row."""
    threshold = fit_quantile(frame, score_column, q)
    return frame.withColumn("threshold", F.lit(threshold).cast("double")).withColumns(
        alert_columns(F.col(score_column), threshold)
    )


@dataclass(frozen=True)
class FeatureFill:
    """Fill values of the model features, kept for scoring later rows."""

    features: tuple[str, ...]
    values: dict[str, float] = field(default_factory=dict)
    filled: dict[str, int] = field(default_factory=dict)


def feature_columns(frame: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """The model features as doubles (booleans as 1 or 0)."""
    return frame.withColumns({f: F.col(f).cast("double") for f in features})


def fit_feature_fill(frame: DataFrame, features: list[str] = MODEL_FEATURES) -> FeatureFill:
    """Exact median of each feature's non-NULL values (0 when all are NULL)."""
    typed = feature_columns(frame, features)
    medians = exact_medians(typed, features)
    row = typed.agg(*[F.count_if(F.col(f).isNull()).alias(f"n_{i}") for i, f in enumerate(features)]).first()
    values = {f: float(m) if m is not None else 0.0 for f, m in zip(features, medians)}
    filled = {f: int(row[f"n_{i}"]) for i, f in enumerate(features)}
    return FeatureFill(tuple(features), values, filled)


def apply_feature_fill(frame: DataFrame, fill: FeatureFill) -> DataFrame:
    return frame.withColumns(
        {f: F.coalesce(F.col(f).cast("double"), F.lit(fill.values[f])) for f in fill.features}
    )


def feature_fill_table(spark, fill: FeatureFill) -> DataFrame:
    rows = [(f, fill.values[f], fill.filled.get(f, 0)) for f in fill.features]
    return spark.createDataFrame(rows, "feature string, fill_value double, filled bigint")


def feature_signals(
    training: DataFrame, features: list[str] = MODEL_FEATURES, rul_weight: float = 0.65, alert_weight: float = 0.35
) -> DataFrame:
    """Rank features by 0.65 * |corr with remaining life| + 0.35 * |corr with the alert label|."""
    typed = feature_columns(training, features).withColumn(
        "_rul", F.col("actual_rul_cycles").cast("double")
    ).withColumn("_alert", F.col("actual_alert").cast("double"))

    def corr(y: str, x: str) -> Column:
        return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))

    stats = typed.agg(
        *[corr("_rul", f).alias(f"r_{i}") for i, f in enumerate(features)],
        *[corr("_alert", f).alias(f"a_{i}") for i, f in enumerate(features)],
    )
    entries = [
        F.struct(
            F.lit(f).alias("feature"),
            F.lit(i).alias("_order"),
            F.col(f"r_{i}").alias("_r"),
            F.col(f"a_{i}").alias("_a"),
        )
        for i, f in enumerate(features)
    ]
    long = stats.select(F.inline(F.array(*entries)))
    defined = F.col("_r").isNotNull() & F.col("_a").isNotNull() & ~F.isnan("_r") & ~F.isnan("_a")
    signal = F.when(defined, F.lit(rul_weight) * F.abs("_r") + F.lit(alert_weight) * F.abs("_a")).otherwise(0.0)
    scored = long.withColumn("signal", round_half_even(signal, 4))
    # Fifteen rows: a single ordered window over them is bounded by the feature count.
    everything = Window.partitionBy()
    ranked = scored.withColumn("_total", F.sum("signal").over(everything)).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("signal"), F.asc("_order"))).cast("int")
    )
    share = F.when(F.col("_total") > 0, F.col("signal") / F.col("_total")).otherwise(F.lit(0.0))
    return ranked.select("feature", "signal", round_half_even(share, 4).alias("share"), "rank")
