"""Null-safe numeric column expressions that stay inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcast.config import RATIO_EPS


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """NaN, +inf and -inf become NULL; finite values and NULL are unchanged."""
    c = col_of(c)
    bad = F.isnan(c) | (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))
    return F.when(bad, F.lit(None).cast("double")).otherwise(c)


def clip_non_negative(c) -> Column:
    """Values below 0 become 0; NULL stays NULL (unlike ``greatest``)."""
    c = col_of(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def clip_between(c, lo, hi) -> Column:
    """Clip to [lo, hi]; NULL stays NULL and a NULL bound does not clip."""
    c, lo, hi = col_of(c), col_of(lo), col_of(hi)
    return F.when(c < lo, lo).when(c > hi, hi).otherwise(c)


def safe_ratio(num, den, eps: float = RATIO_EPS) -> Column:
    """``num / (den + eps)``; NULL when an operand is NULL or the divisor is 0."""
    return F.try_divide(col_of(num), col_of(den) + F.lit(eps))


def unit_ratio(num, den, eps: float = RATIO_EPS) -> Column:
    """``safe_ratio`` clipped to [0, 1]."""
    return clip_between(safe_ratio(num, den, eps), F.lit(0.0), F.lit(1.0))


# Plain decimal text: optional sign, digits with at most one point (one digit
# at least), optional exponent; surrounding white space is allowed.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def parse_decimal_text(c) -> Column:
    """Text that is a plain decimal number as a double, anything else NULL."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.regexp_extract(c, DECIMAL_TEXT, 1).cast("double"))
