"""Column expressions shared by the operators.

All of them stay inside Spark's expression engine (no Python per row), so they
take part in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: What a decimal number with white space around it is written with.
NUMBER_CHARACTERS = "0123456789+-.eE \t\n\r\v\f"


def round_half_even(col: Column, places: int) -> Column:
    """Round like NumPy: scale, round half to even on the binary value, scale back."""
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def clip(col: Column, low: float, high: float) -> Column:
    """Clip to [low, high], keeping NULL as NULL (``greatest``/``least`` skip NULLs)."""
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(col.cast("double"), F.lit(float(low))), F.lit(float(high)))
    )


def clip_or_zero(col: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clip to [low, high] with NULL counted as 0."""
    return F.least(F.greatest(F.coalesce(col.cast("double"), F.lit(0.0)), F.lit(float(low))), F.lit(float(high)))


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL so that comparisons on missing values stay false."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def strip(col: Column) -> Column:
    """Text without white space (blanks, tabs, line breaks) at either end."""
    return F.btrim(col, F.lit(" \t\n\r\v\f"))


def parse_number(col: Column) -> Column:
    """Text to double: strips white space; NaN, infinity, empty and non-numeric text give NULL.

    A plain cast also takes type suffixes such as ``1.5d`` and hexadecimal numbers, so other characters rule a
    text out.  This costs far less than a regular expression on tables with many number fields.
    """
    value = col.try_cast("double")
    return F.when((F.translate(col, NUMBER_CHARACTERS, "") == "") & (F.abs(value) < float("inf")), value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, or 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def is_close(a: Column, b: Column, rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """NumPy's ``isclose(a, b)``: |a - b| <= atol + rtol * |b|."""
    return F.abs(a - b) <= F.lit(atol) + F.lit(rtol) * F.abs(b)


def type_tokens(col: Column) -> Column:
    """Incident type list: split on commas, trim, drop blanks, case kept."""
    return F.filter(F.transform(F.split(F.coalesce(col, F.lit("")), ","), lambda t: F.trim(t)), lambda t: t != "")


def type_label(tokens: Column) -> Column:
    """Display label of a token list, e.g. ``Low Voltage, High Temperature``."""
    words = F.transform(tokens, lambda t: F.initcap(F.regexp_replace(t, "_", " ")))
    return F.when(F.size(tokens) == 0, F.lit("No incident type")).otherwise(F.array_join(words, ", "))


def status_label(col: Column) -> Column:
    """Status text for display: underscores to spaces, one space between words, sentence case."""
    text = F.trim(F.regexp_replace(F.regexp_replace(F.coalesce(col, F.lit("")), "_", " "), r"\s+", " "))
    lowered = F.lower(text)
    sentence = F.concat(F.upper(F.substring(lowered, 1, 1)), F.substring(lowered, 2, 1 << 30))
    return F.when(text == "", F.lit("Not available")).otherwise(sentence)


def file_stem(path: Column) -> Column:
    """Final path component without its last suffix, as ``pathlib.Path.stem``."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"(.)\.[^.]*$", "$1")


def parent_name(path: Column) -> Column:
    """Name of the folder that directly holds the file ('' at the top level)."""
    return F.substring_index(F.substring_index(F.concat(F.lit("/"), path), "/", -2), "/", 1)
