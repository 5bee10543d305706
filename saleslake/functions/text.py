"""Validation and normalization helpers for free-text fields in sales messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(text: Column | str) -> Column:
    """Return false for null, empty or space-only values, and true otherwise."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def lower_trim(text: Column | str) -> Column:
    """Lowercase ``text`` and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim ``text``, and collapse consecutive spaces. Accents and Unicode form are preserved."""
    return F.regexp_replace(lower_trim(text), " {2,}", " ")
