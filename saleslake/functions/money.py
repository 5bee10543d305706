"""Aggregation and rounding helpers for ranking and comparing floating-point amounts at cent precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A purchase is high-value when its amount is strictly greater than this threshold.
HIGH_VALUE_THRESHOLD = 500.0


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_in_cents(amount_col: str) -> Column:
    """Sum ``amount_col`` in whole cents, rounding half up. Return null for empty or all-null input.

    Whole and fractional cents are summed separately. Whole numbers sum exactly in any order, so the result does not
    depend on partitioning. Unlike a decimal sum, this neither slows the scan nor overflows.
    """
    cents = F.col(amount_col) * 100
    whole_cents = F.rint(cents)
    return F.round(F.sum(whole_cents) + F.round(F.sum(cents - whole_cents), 6))


def round_to_cents(amount: Column) -> Column:
    """Round ``amount`` half up to two decimals, first removing floating-point error that could affect ties."""
    return F.round(F.round(amount, 9), 2)
