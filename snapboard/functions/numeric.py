"""Rounding and safe numeric conversion.

Rounding is half-to-even on the scaled double (``rint``), which is what the
scores are defined with; Spark's ``round`` rounds halves up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MAX = 9.223372036854775807e18


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: Column | str, digits: int = 0) -> Column:
    """Nearest value with ``digits`` decimals, halves to even; -0.0 becomes 0.0."""
    c = _c(c)
    if digits == 0:
        return F.rint(c) + F.lit(0.0)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def to_long(c: Column | str) -> Column:
    """A whole double as bigint; null when not finite or outside bigint."""
    c = _c(c)
    ok = c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(LONG_MAX))
    return F.when(ok, c.cast("bigint")).otherwise(F.lit(None).cast("bigint"))


def round_long(c: Column | str) -> Column:
    """``rint`` then bigint, null when it does not fit."""
    return to_long(F.rint(_c(c)))


def exact_long(text: Column | str) -> Column:
    """Read text as a decimal number that must be an exact integer in bigint range.

    Accepts an optional sign, digits, an optional fraction and an optional
    exponent ('1.0', '3e17'); anything else, or a value with a non-zero
    fraction or outside bigint, gives null.
    """
    t = _c(text)
    # nearly all numbers are plain runs of digits
    plain = t.rlike("^[0-9]{1,18}$")
    exponent = "(?:[eE][+-]?[0-9]+)?$"
    number = t.rlike(r"^[+-]?(?=\.?[0-9])[0-9]*\.?[0-9]*" + exponent)
    zero = t.rlike("^[+-]?[0.]*" + exponent)
    # a whole number with more digits between its outer zeros is too large, and one with fewer is an exact decimal
    short = t.rlike(r"^[+-]?[0.]*(?:[0-9]\.?){1,19}[0.]*" + exponent)
    value = t.try_cast("decimal(38,19)")
    whole = short & (value != 0) & (value == F.floor(value))
    return F.when(plain, t.cast("bigint")).when(number, F.when(zero, F.lit(0).cast("bigint")).when(whole, value.try_cast("bigint")))
