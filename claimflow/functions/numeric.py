"""Exact numeric helpers.

Reports round half away from zero. Money is carried as ``decimal(12,2)`` so
sums are exact; ratios are computed once, in integers, so a value never goes
through two roundings (``avg(decimal)`` would round to six places first).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT38 = T.DecimalType(38, 0)
MONEY = T.DecimalType(12, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Dollars as ``decimal(12,2)``, rounded half away from zero; NaN, infinities and overflow become null."""
    return col(c).try_cast(MONEY)


def cents(c: str | Column) -> Column:
    """Whole cents of a money column as bigint (money is exact, so this is exact)."""
    return (col(c) * 100).cast(T.LongType())


def _int38(c: Column) -> Column:
    return c.cast(INT38)


def idiv(a: Column, b: Column) -> Column:
    """Integer division of integral decimals, truncating toward zero."""
    return F.call_function("div", a, b)


def scaled_ratio(num: str | Column, den: str | Column, places: int, scale: int = 0) -> Column:
    """``num / (den * 10**scale) * 10**places`` rounded half away from zero, as bigint.

    ``num`` and ``den`` must hold integral values (counts, cents, days). The
    quotient is formed in integer arithmetic, so the rounding is exact; a null
    or zero denominator gives null.
    """
    n = _int38(col(num))
    d = _int38(col(den))
    e = places - scale
    if e > 0:
        n = n * F.lit(10**e).cast(INT38)
    elif e < 0:
        d = d * F.lit(10 ** (-e)).cast(INT38)
    an, ad = F.abs(n), F.abs(d)
    q = idiv(an * 2 + ad, ad * 2)
    return F.when(d != 0, F.when((n < 0) != (d < 0), -q).otherwise(q))


def ratio(num: str | Column, den: str | Column, places: int, scale: int = 0) -> Column:
    """``num / (den * 10**scale)`` rounded half away from zero to ``places`` decimals, as double."""
    return scaled_ratio(num, den, places, scale).cast(T.DoubleType()) / F.lit(float(10**places))


def ratio_decimal(num: str | Column, den: str | Column, places: int, dtype: T.DecimalType) -> Column:
    """Like :func:`ratio` but returns an exact decimal of type ``dtype``."""
    n = _int38(col(num)) * F.lit(10**places).cast(INT38)
    d = _int38(col(den))
    an, ad = F.abs(n), F.abs(d)
    q = idiv(an * 2 + ad, ad * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, (signed.cast(INT38) / F.lit(10**places).cast(INT38)).cast(dtype))


def half_away(c: str | Column, places: int) -> Column:
    """Round a double half away from zero (on its shortest decimal form)."""
    return F.round(col(c), places)


def sum0(c: str | Column) -> Column:
    """Sum that is 0, not null, over no values."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def money_total(c: str | Column) -> Column:
    """Exact money sum as double; 0 over no values."""
    return F.coalesce(F.sum(col(c)), F.lit(0).cast(MONEY)).cast(T.DoubleType())


def money_total_or_null(c: str | Column) -> Column:
    """Exact money sum as double; null over no values."""
    return F.sum(col(c)).cast(T.DoubleType())


def mean_money(c: str | Column, places: int = 2) -> Column:
    """Mean of a money column, exact, rounded half away from zero."""
    return ratio(F.sum(cents(c)), F.count(col(c)), places, scale=2)


def mean_int(c: str | Column, places: int) -> Column:
    """Mean of an integral column, exact, rounded half away from zero."""
    return ratio(F.sum(col(c)), F.count(col(c)), places)


def pct(count: str | Column, total: str | Column, places: int = 2) -> Column:
    """``100 * count / total`` rounded half away from zero."""
    return ratio(_int38(col(count)) * 100, total, places)


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))
