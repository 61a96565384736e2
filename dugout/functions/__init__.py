"""Scalar column functions. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exponent of the Pythagorean expectation used for baseball win rates.
PYTHAGOREAN_EXPONENT = 1.83


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c) -> Column:
    """Read a value held as text (or as a number) as a double.

    Surrounding spaces are ignored; text that is no finite decimal number, such as
    ``'.---'``, ``'-.--'``, ``'NaN'``, ``'5d'`` or ``'0x1p3'``, gives NULL.
    """
    text = F.trim(_col(c).cast("string"))
    x = text.try_cast("double")
    # The cast also reads type suffixes, hexadecimal digits and names of special values.
    decimal = F.translate(text, "0123456789.+-eE \t\r\n", "") == ""
    return F.when(decimal & (F.abs(x) != F.lit(float("inf"))), x)


def to_whole(c) -> Column:
    """Read a count held as text or number as a bigint; fractional or bad text gives NULL."""
    x = to_number(c)
    return F.when(x == F.floor(x), x.cast("bigint"))


def parse_date(c, pattern: str) -> Column:
    """Parse text as a date in exactly ``pattern`` (for example ``yyyy-MM-dd`` or
    ``MM/dd/yyyy``); text that is not a valid date in that pattern gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(pattern)).cast("date")


def date_param(value) -> Column:
    """A date parameter given as a date or as text in ``yyyy-MM-dd`` or ``MM/dd/yyyy``;
    other text is an error."""
    if isinstance(value, str):
        for pattern in ("%Y-%m-%d", "%m/%d/%Y"):
            try:
                return F.lit(dt.datetime.strptime(value.strip(), pattern).date())
            except ValueError:
                continue
        raise ValueError(f"not a date: {value!r}")
    return F.lit(value).cast("date")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` with NULL instead of an error or NaN when ``den`` is zero."""
    return F.when(den != 0, num / den)


def pythagorean_win_rate(scored, allowed, exponent: float = PYTHAGOREAN_EXPONENT) -> Column:
    """Expected win rate ``s^e / (s^e + a^e)``.

    NULL when either input is NULL or negative, or both are zero: a linear output
    layer can predict negative runs, and a negative base has no real power.
    """
    s, a = _col(scored), _col(allowed)
    se, ae = F.pow(s, F.lit(exponent)), F.pow(a, F.lit(exponent))
    ok = (s >= 0) & (a >= 0) & ((s > 0) | (a > 0))
    return F.when(ok, se / (se + ae))


def minmax(c, lo, hi, constant=None) -> Column:
    """``(c - lo) / (hi - lo)``; where ``hi == lo`` the result is ``constant`` (NULL by default)."""
    x, lo, hi = _col(c), _col(lo), _col(hi)
    const = F.lit(constant).cast("double") if constant is not None else F.lit(None).cast("double")
    return F.when(hi != lo, (x - lo) / (hi - lo)).when(hi == lo, const)


def text_key(c) -> Column:
    """Text with surrounding white space removed; inner spaces, case and Unicode kept."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
