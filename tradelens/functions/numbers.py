"""Number parsing for text cells of tester reports and parameter texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def clean_number_text(text: Column) -> Column:
    """Remove thousands commas and surrounding white space."""
    return F.trim(F.regexp_replace(text, ",", ""))


def parse_decimal(text: Column) -> Column:
    """The number in ``text``, or NULL when it is not a plain decimal number."""
    cleaned = clean_number_text(text)
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.cast("double"))


def decimal_or_zero(text: Column) -> Column:
    """The number in ``text``, or 0 when it is missing or not a decimal number."""
    return F.coalesce(parse_decimal(text), F.lit(0.0))


def long_or_zero(text: Column) -> Column:
    return decimal_or_zero(text).cast("bigint")


def parse_long(text: Column) -> Column:
    return parse_decimal(text).cast("bigint")


def head_text(text: Column) -> Column:
    """Text before the first ``(``, trimmed: ``"3100.00 (0.31%)"`` gives ``"3100.00"``."""
    return F.trim(F.substring_index(text, "(", 1))


def paren_text(text: Column) -> Column:
    """Text inside the first pair of parentheses, trimmed."""
    return F.trim(F.regexp_extract(text, r"\(([^)]*)\)", 1))


def percent_ratio(text: Column) -> Column:
    """``"(25.00%)"`` gives 0.25; text that is not a number gives 0."""
    return decimal_or_zero(F.regexp_replace(paren_text(text), "%", "")) / F.lit(100.0)
