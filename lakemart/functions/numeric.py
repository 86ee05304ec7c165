"""Exact money arithmetic and half-away-from-zero rounding.

Money stays ``decimal`` until the very end. Ratios are rounded with integer
arithmetic so that ties are decided on the exact rational value, never on a
binary floating-point approximation of it (``round(1.005, 2)`` differs
between engines; ``rounded_quotient(1005, 1000)`` does not).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_div(a: Column, b: Column) -> Column:
    """Integral division truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", a, b)


def to_cents(amount: Column | str) -> Column:
    """A ``decimal(p,2)`` amount as a whole number of hundredths (bigint)."""
    return (_c(amount) * F.lit(100)).cast("bigint")


def money_to_double(amount: Column | str) -> Column:
    """Round a decimal amount half away from zero to cents, as a double."""
    return F.round(_c(amount), 2).cast("double")


def rounded_quotient(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    Both inputs are integral. The result is NULL when either is NULL or the
    denominator is 0 (``try_divide`` semantics). Computed as
    ``(2*|n|*10^d + |q|) div (2*|q|)`` so no intermediate value is inexact.
    """
    n = _c(numerator).cast("bigint")
    q = _c(denominator).cast("bigint")
    scale = 10**digits
    magnitude = F.abs(n) * F.lit(2 * scale) + F.abs(q)
    whole = F.when(q != 0, int_div(magnitude, F.abs(q) * F.lit(2)))
    signed = whole * F.signum(n).cast("bigint") * F.signum(q).cast("bigint")
    return (signed / F.lit(float(scale))).cast("double")


def cents_quotient(cents: Column | str, denominator: Column | str) -> Column:
    """A total in cents divided by a count, rounded to cents, as a double amount."""
    return rounded_quotient(_c(cents), _c(denominator), digits=0) / F.lit(100.0)


def percent(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when whole is 0."""
    return rounded_quotient(_c(part).cast("bigint") * F.lit(100), _c(whole), digits)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator).cast("double"))
