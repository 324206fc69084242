"""Exact money arithmetic and rounding.

Prices are doubles, and a double sum depends on the order in which a
distributed aggregate adds its partials, so ties and ranks could change
between runs.  Money is therefore summed as DECIMAL(18,4), which is exact for
prices of up to four decimals, and converted to double at the end.  A price
too large for that type is added as a double, so no finite price is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.text import col_of

MONEY = "decimal(18,4)"

#: Amounts from here on are added as doubles.
LARGE = 1e13


def money(c: Column | str) -> Column:
    """A price as an exact decimal; NULL when it is too large for one."""
    amount = col_of(c)
    return F.when(F.abs(amount) < LARGE, amount).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum of a price column as a double, exact but for amounts of LARGE and more (NULL when no value)."""
    amount = col_of(c)
    exact = F.sum(money(amount)).cast("double")
    large = F.sum(F.when(F.abs(amount) >= LARGE, amount).cast("double"))
    return F.when(large.isNull(), exact).otherwise(large + F.coalesce(exact, F.lit(0.0)))


def money_sum_if(cond: Column, c: Column | str) -> Column:
    """Sum of the prices of rows that match, 0 (not NULL) when none do."""
    return F.coalesce(money_sum(F.when(cond, col_of(c))), F.lit(0.0))


def ratio(numerator: Column, count: Column) -> Column:
    """``numerator / max(count, 1)`` as a double: the divisor never reaches zero."""
    return numerator.cast("double") / F.greatest(count, F.lit(1))


def exact_floor_div(a: Column, b: Column) -> Column:
    """``a div b`` for non-negative longs, exact: ``(a - a mod b) / b``."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def rounded_mean(total: Column, n: Column, digits: int = 2) -> Column:
    """Mean ``total / n`` of whole numbers, rounded half away from zero.

    Computed in integers, so a mean such as 41/40 = 1.025 rounds to 1.03
    exactly, with no binary floating-point error and no overflow of an
    intermediate double.  NULL when ``n`` is 0.
    """
    scale = 10**digits
    a = F.abs(total) * (2 * scale) + n
    b = n * 2
    return F.when(n > 0, F.signum(total) * exact_floor_div(a, b) / F.lit(float(scale)))
