"""Numeric expressions on doubles and on small per-series arrays.

The array expressions are written as Spark SQL text and parsed once into a
Column: a deep lambda built call by call through the Python API costs
thousands of round trips to the JVM, while the parsed expression is the
same plan. Arguments are SQL expressions, usually column names. Every
number is written as a double literal, since a bare ``0.6`` in SQL text is
a decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dbl(x: float) -> str:
    """A SQL double literal of ``x``, exact to the last bit."""
    text = repr(float(x))
    if "e" in text or "inf" in text or "nan" in text:
        return f"CAST('{text}' AS DOUBLE)"
    return f"{text}D"


def round_cents(x: Column) -> Column:
    """Round to cents, half to even, without negative zero.

    The value is first snapped to a millionth of a cent so that a result
    that should sit exactly on a half cent, but carries float noise, rounds
    the same way on every engine.
    """
    r = F.rint(F.rint(x * F.lit(1e8)) / F.lit(1e6)) / F.lit(100.0)
    return F.when(r == 0, F.lit(0.0)).otherwise(r)


def sum_sql(arr: str) -> str:
    return f"aggregate({arr}, 0.0D, (acc, v) -> acc + v)"


def mean_sql(arr: str) -> str:
    return f"({sum_sql(arr)} / size({arr}))"


def quantile_sql(sorted_values: str, n: str, p: float) -> str:
    """Linearly interpolated ``p``-quantile of an ascending array of length ``n``.

    The position is ``p * (n - 1)``; between its neighbours the value is
    interpolated from the nearer end, as NumPy's linear method does.
    """
    pos = f"(CAST({n} - 1 AS DOUBLE) * {dbl(p)})"
    return (
        f"transform(array(named_struct("
        f"'a', get({sorted_values}, CAST(floor({pos}) AS INT)), "
        f"'b', get({sorted_values}, CAST(ceil({pos}) AS INT)), "
        f"'t', {pos} - floor({pos}))), "
        f"q -> CASE WHEN q.t >= 0.5D THEN q.b - (q.b - q.a) * (1.0D - q.t) "
        f"ELSE q.a + (q.b - q.a) * q.t END)[0]"
    )


def sorted_quantile(sorted_values: str, n: str, p: float) -> Column:
    return F.expr(quantile_sql(sorted_values, n, p))


def slope_sql(ys: str, n: str, x0: int = 0) -> str:
    """Least-squares slope of ``ys`` against ``x = x0 .. x0 + n - 1``; 0 for one point.

    Uses ``sum((x - mean_x) * y) / sum((x - mean_x)^2)``. The denominator
    is ``n (n^2 - 1) / 12`` exactly, and since the ``x - mean_x`` sum to
    zero, the numerator needs no mean of ``y``: one pass over ``ys``.
    """
    nd = f"CAST({n} AS DOUBLE)"
    return (
        f"transform(array(named_struct('ys', {ys}, 'nd', {nd}, "
        f"'xm', {dbl(x0)} + ({nd} - 1.0D) / 2.0D)), b -> "
        f"CASE WHEN b.nd > 1.0D THEN "
        f"aggregate(zip_with(b.ys, sequence({x0}, {x0} + CAST(b.nd AS INT) - 1), "
        f"(y, x) -> (CAST(x AS DOUBLE) - b.xm) * y), 0.0D, (acc, v) -> acc + v) "
        f"/ (b.nd * (b.nd * b.nd - 1.0D) / 12.0D) "
        f"ELSE 0.0D END)[0]"
    )


def intercept_sql(ys: str, n: str, slope: str, x0: int = 0) -> str:
    """Intercept of the least-squares line with the given ``slope``."""
    nd = f"CAST({n} AS DOUBLE)"
    return f"({sum_sql(ys)} / {nd} - ({slope}) * ({dbl(x0)} + ({nd} - 1.0D) / 2.0D))"


def linear_slope(ys: str, n: str, x0: int = 0) -> Column:
    return F.expr(slope_sql(ys, n, x0))


def linear_intercept(ys: str, n: str, slope: str, x0: int = 0) -> Column:
    return F.expr(intercept_sql(ys, n, slope, x0))


def positions(arr: Column | str) -> Column:
    """``posexplode`` of an array that is never null or empty.

    The outer form returns the same rows for such arrays. Unlike the inner
    form it makes the optimizer add no ``size(arr) > 0`` filter, which it
    would push below the projections and so compute the array twice.
    """
    return F.posexplode_outer(arr)
