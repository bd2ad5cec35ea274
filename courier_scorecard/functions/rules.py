"""Column expressions of the rating rules.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..policy import RatingPolicy

# Exact decimal types for weights and sums: sums do not depend on row order.
WEIGHT_DECIMAL = "decimal(12,4)"


def contains_word(text: Column, word: str) -> Column:
    """Case-insensitive substring test on the stored text, NULL for NULL text."""
    return F.lower(text).contains(word.lower())


def clean_name(text: Column, words: Iterable[str]) -> Column:
    """True when the text is present and contains none of the words (case ignored).

    NULL text gives false, so a filter on it drops missing names.
    """
    cond = text.isNotNull()
    for w in words:
        cond = cond & ~contains_word(text, w)
    return F.coalesce(cond, F.lit(False))


def counted_order_status(status: Column, policy: RatingPolicy) -> Column:
    return (status < policy.counted_status_below) | status.isin(*policy.counted_status_extra)


def repaired_hours(hours: Column, shift: Column, policy: RatingPolicy) -> Column:
    """Hours outside the plausible range become the shift's default; NULL stays NULL."""
    default = F.lit(policy.other_shift_hours)
    for shift_type, value in reversed(policy.shift_default_hours):
        default = F.when(shift == F.lit(shift_type), F.lit(value)).otherwise(default)
    implausible = (hours < policy.min_hours) | (hours > policy.max_hours)
    return F.when(implausible, default).otherwise(hours)


def is_ecom(source: Column, outlet_name: Column, policy: RatingPolicy) -> Column:
    """E-commerce flag under three-valued logic: NULL when it cannot be decided."""
    return (source == F.lit(policy.ecom_source)) | contains_word(outlet_name, policy.ecom_outlet_word)


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from start to end, truncated toward zero; NULL when either is NULL.

    The difference is taken as an interval, so local times need no time zone.
    """
    return (end - start).cast("interval minute").cast("bigint")


def round_one_decimal(c: Column) -> Column:
    """One decimal, halves to even on the double value times ten (2.25 -> 2.2, 2.75 -> 2.8)."""
    return F.rint(c * F.lit(10.0)) / F.lit(10.0)


def rating_of(weighted_score: Column, policy: RatingPolicy) -> Column:
    """Scale a weighted score to a rating; capped at the top only."""
    capped = F.when(weighted_score > F.lit(policy.max_score), F.lit(policy.max_score)) \
        .otherwise(weighted_score)
    span = policy.max_score - policy.min_score
    return F.lit(policy.rating_scale) * ((capped - F.lit(policy.min_score)) / F.lit(span))


def limit_float(c: Column, policy: RatingPolicy) -> Column:
    lim = policy.float_limit
    return F.when(c > F.lit(lim), F.lit(lim)).when(c < F.lit(-lim), F.lit(-lim)).otherwise(c)


def round_whole_half_up(c: Column) -> Column:
    """Whole number, halves away from zero (4.5 -> 5, -4.5 -> -5), as a bigint."""
    return F.round(c, 0).cast("bigint")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
