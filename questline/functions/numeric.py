"""Exact half-up rounding of means and ratios.

``avg`` over a decimal rounds to scale + 4 before any final ``round``, and
decimal division rounds to six places, so both can round twice. These helpers
stay in integer arithmetic: for an integer numerator ``n`` and a positive
integer denominator ``d``, ``round_half_up(n / d, s)`` is
``sign(n) * ((2 * 10^s * |n| + d) div (2 * d)) / 10^s``.

Arguments are SQL expressions over column names (``"total"``,
``"samples * 1000000"``), so each helper is one expression built in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_sql(num: str, den: str, scale: int, factor: int = 1, precision: int = 18) -> str:
    """SQL text of ``round_half_up(factor * num / den, scale)`` as ``decimal(precision, scale)``; NULL unless den > 0."""
    mult = factor * (10**scale)
    n = f"CAST(({num}) AS DECIMAL(38,0))"
    d = f"CAST(({den}) AS DECIMAL(38,0))"
    a = f"({2 * mult} * abs({n}) + {d})"
    b = f"(2 * {d})"
    units = f"(CAST(({a} - pmod({a}, {b})) / {b} AS DECIMAL(38,0)) * CAST(signum({n}) AS DECIMAL(1,0)))"
    return f"CASE WHEN {d} > 0 THEN CAST({units} / {10**scale} AS DECIMAL({precision},{scale})) END"


def half_up_scaled(num: str, den: str, scale: int, factor: int = 1, precision: int = 18) -> Column:
    """``round_half_up(factor * num / den, scale)`` as a decimal column.

    ``num`` and ``den`` are integer-valued SQL expressions; the result is NULL
    unless ``den`` is positive. Negative numerators round away from zero on
    ties, as SQL ``ROUND`` does.
    """
    return F.expr(half_up_sql(num, den, scale, factor, precision))


def half_up_mean(total: str, count: str, scale: int = 2, precision: int = 12) -> Column:
    """Mean ``total / count`` of integers rounded half up; NULL for no rows."""
    return half_up_scaled(total, count, scale, 1, precision)


def half_up_ratio(part: str, whole: str, scale: int = 1, precision: int = 5) -> Column:
    """Percentage ``100 * part / whole`` rounded half up; NULL when whole is 0."""
    return half_up_scaled(part, whole, scale, 100, precision)
