"""Numeric column helpers with explicit NULL, NaN and Infinity rules.

Spark runs with ANSI mode on, where ``x / 0.0`` raises.  Rates in this library
follow IEEE arithmetic instead (``x/0 = Infinity``, ``0/0 = NaN``) and keep
NULL, NaN and Infinity as three distinct states, so every division goes
through :func:`ieee_div`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INF = float("inf")

# Staff and student counts carry at most a few decimals.  Summing them as
# decimals makes every sum exact, so results do not depend on partitioning
# or summation order and exact-duplicate removal after a union is reliable.
SUM_DECIMAL = DecimalType(28, 6)
LAST_BITS = 1e-14  # a decimal may differ from a double by the double's own rounding


def col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def null_double() -> Column:
    return F.lit(None).cast("double")


def ieee_div(numerator, denominator) -> Column:
    """IEEE-754 division: n/0 is +-Infinity, 0/0 and NaN/0 are NaN, NULL propagates."""
    n, d = col(numerator).cast("double"), col(denominator).cast("double")
    by_zero = (
        F.when(F.isnan(n) | (n == 0), F.lit(float("nan")))
        .when(n > 0, F.lit(INF))
        .otherwise(F.lit(-INF))
    )
    return (
        F.when(n.isNull() | d.isNull(), null_double())
        .when(d == 0, by_zero)
        .otherwise(F.try_divide(n, d))
    )


def is_missing(c) -> Column:
    """True for NULL or NaN (the two states a missing value can take)."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def is_finite(c) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def nan_to_null(c) -> Column:
    return F.nanvl(col(c), null_double())


def _exact_sum_sql(name: str) -> str:
    x = f"CAST(`{name}` AS DOUBLE)"
    finite = f"({x} IS NOT NULL AND NOT isnan({x}) AND abs({x}) != double('Infinity'))"
    exact = f"try_cast(CASE WHEN {finite} THEN {x} END AS {SUM_DECIMAL.simpleString()})"
    whole = f"coalesce(abs(CAST({exact} AS DOUBLE) - {x}) <= abs({x}) * {LAST_BITS}D, false)"
    dec = f"CAST(sum(CASE WHEN {whole} THEN {exact} END) AS DOUBLE)"
    odd = f"sum(CASE WHEN NOT {whole} THEN {x} END)"
    return f"CASE WHEN {odd} IS NOT NULL THEN {odd} + coalesce({dec}, 0D) ELSE {dec} END"


def exact_sum(c) -> Column:
    """Sum of non-null values, returned as double; exact where decimals can hold the values.

    NULL when there is no non-null value.  Values that a decimal would change
    (very large ones, more than six decimals, NaN, Infinity) are added as
    doubles, so none is lost and NaN and Infinity propagate.
    """
    if isinstance(c, str):
        return F.expr(_exact_sum_sql(c))
    c = c.cast("double")
    exact = F.when(is_finite(c), c).try_cast(SUM_DECIMAL)
    whole = F.coalesce(F.abs(exact.cast("double") - c) <= F.abs(c) * LAST_BITS, F.lit(False))
    dec_sum = F.sum(F.when(whole, exact)).cast("double")
    odd_sum = F.sum(F.when(~whole, c))
    return F.when(odd_sum.isNotNull(), odd_sum + F.coalesce(dec_sum, F.lit(0.0))).otherwise(dec_sum)


def sum_or_zero(c) -> Column:
    """Sum ignoring NULLs; 0 when the group holds no value."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def sum_strict(c) -> Column:
    """Sum where any NULL member makes the whole sum NULL."""
    return F.when(F.count(col(c)) == F.count(F.lit(1)), exact_sum(c))


def whole_text(c) -> Column:
    """Text of a value rounded to a whole number, e.g. ``17`` not ``17.0``.

    Non-finite values print as ``NaN``, ``Inf`` and ``-Inf``; NULL stays NULL.
    """
    c = col(c).cast("double")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(c == F.lit(INF), F.lit("Inf"))
        .when(c == F.lit(-INF), F.lit("-Inf"))
        .otherwise(F.bround(c, 0).cast("decimal(38,0)").cast("string"))
    )
