"""Normalize manually entered text. Comparisons are case-insensitive, but whitespace and accents are significant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    lpad,
    nullif,
    rlike,
    struct,
    trim,
    when,
)

# Normalized placeholders that staff enter for a missing lot or tote number.
MISSING_VALUE_MARKERS = ("", "na")


def fold(text: Column | str) -> Column:
    """Lowercase text for case-insensitive comparisons, joins, grouping and sorting."""
    return lower(text)


def normalize_column(name: str) -> Column:
    """Lowercase a column's values, preserving the column name."""
    return fold(name).alias(name)


def label(text: Column | str) -> Column:
    """Normalize a lot or tote number, mapping missing-value markers to null."""
    normalized = fold(text)
    return when(~normalized.isin(*MISSING_VALUE_MARKERS), normalized)


def normalize_barcode(text: Column | str) -> Column:
    """Pad a barcode to 14 digits, restoring any lost leading zeros. Return null if the text is not a barcode."""
    return when(rlike(trim(text), lit(r"\A[0-9]{1,14}\z")), lpad(trim(text), 14, "0"))


def product_barcode(text: Column | str) -> Column:
    """Return the product key from ``normalize_barcode``, falling back to the lowercased text; null if empty."""
    return coalesce(normalize_barcode(text), nullif(fold(text), lit("")))


def greatest_text(name: str) -> Column:
    """Return a group's case-insensitive maximum. Ties break on the original text, so the result is deterministic."""
    return F.max(struct(fold(name), name))[name].alias(name)
