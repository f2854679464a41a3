"""Exact money arithmetic.

Amounts are ``decimal(18,2)``. Ratios such as ``gross / base * pool`` are worked
out in integer cents held in ``decimal(38,0)``: multiply first, then divide once
with an exact integral division and round half away from zero. Plain decimal
division in Spark keeps only six fractional digits, which is not enough for
shares of large pools.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"
LONG_BOUND = 2 ** 61


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled(c: str | Column, scale: int) -> Column:
    """``c * 10**scale`` as an exact wide integer (``c`` must have at most ``scale`` decimals)."""
    return (_c(c) * F.lit(10 ** scale)).cast(WIDE)


def cents(c: str | Column) -> Column:
    """An amount in whole cents, exact."""
    return scaled(c, 2)


def _exact_quotient(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for non-negative integer decimals, exactly.

    ``a - a % b`` is a multiple of ``b``, so the decimal division is exact. (Spark's
    ``div`` returns a 64-bit long and wraps silently beyond 9.2e18.)
    """
    return ((a - a % b) / b).cast(WIDE)


def div_round(n: Column, d: Column) -> Column:
    """``round(n / d)`` half away from zero, for integer-valued ``n`` and ``d > 0``.

    ``floor((2|n| + d) / 2d)`` rounds ``|n| / d`` half up; the sign is put back
    with ``when`` so that negative halves round away from zero. Up to
    ``LONG_BOUND`` no step leaves 64 bits, where the same division is much faster.
    """
    n = n.cast(WIDE)
    d = d.cast(WIDE)
    two_d = d * F.lit(2)
    pos = _exact_quotient(n * F.lit(2) + d, two_d)
    neg = -_exact_quotient(-n * F.lit(2) + d, two_d)
    long_n, long_d = n.cast("bigint"), d.cast("bigint")
    size = F.call_function("div", F.abs(long_n) * 2 + long_d, long_d * 2)
    fits = n.between(-LONG_BOUND, LONG_BOUND) & (d <= LONG_BOUND)
    return (F.when(fits, F.when(long_n < 0, -size).otherwise(size).cast(WIDE))
            .otherwise(F.when(n >= 0, pos).otherwise(neg).cast(WIDE)))


def from_units(c: Column, scale: int, precision: int = 18) -> Column:
    """Integer units of ``10**-scale`` back to ``decimal(precision, scale)``.

    The units are narrowed to ``decimal(precision, 0)`` before dividing: a
    ``decimal(38,0)`` dividend would leave Spark room for only six fractional
    digits and silently round finer scales.
    """
    return (c.cast(f"decimal({precision},0)") / F.lit(10 ** scale)).cast(
        f"decimal({precision},{scale})")


def share_of_pool(weight: str | Column, total: str | Column, pool: str | Column,
                  scale: int = 2) -> Column:
    """``round(weight / total * pool, scale)``, or 0 unless ``total > 0``.

    ``weight``, ``total`` and ``pool`` are money (two decimals). The result is a
    ``decimal(18, scale)``.
    """
    n = cents(weight) * cents(pool) * F.lit(10 ** scale)
    d = cents(total) * F.lit(100)
    units = F.when(cents(total) > 0, div_round(n, d)).otherwise(F.lit(0))
    return from_units(units, scale)


def round_half_away(c: str | Column, scale: int) -> Column:
    """Decimal rounding half away from zero (Spark's ``round`` on decimals)."""
    return F.round(_c(c), scale)


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(_c(c), F.lit(0))
