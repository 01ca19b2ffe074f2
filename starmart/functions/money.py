"""Exact money arithmetic.

Amounts are stored as doubles, but summing doubles gives low digits that
depend on row order, so totals would change with partitioning. Every sum
here casts the amount to a four-place decimal first, sums exactly, rounds
(half away from zero) only where a report asks, and returns a double last.
Amounts below 10^24 are summed exactly. NaN, infinity and anything larger
cannot be summed, so they stop the query instead of vanishing from a total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT_DECIMAL = T.DecimalType(28, 4)
# Wide enough for sums of sums and for fan-out weights.
TOTAL_DECIMAL = T.DecimalType(38, 4)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(amount: str | Column) -> Column:
    """The amount as a four-place decimal; fails on an amount that no decimal can hold."""
    value = _col(amount)
    unfit = F.raise_error(F.concat(F.lit("an amount cannot be summed: "), value.cast("string")))
    return F.coalesce(value.try_cast(AMOUNT_DECIMAL), F.when(value.isNotNull(), unfit.cast(AMOUNT_DECIMAL)))


def exact_sum(amount: str | Column) -> Column:
    """Exact sum of amounts; NULLs skipped, NULL when there is no amount."""
    return F.sum(exact(amount)).cast(TOTAL_DECIMAL)


def resum(total: str | Column) -> Column:
    """Exact sum of partial decimal totals (for two-stage aggregation)."""
    return F.sum(_col(total)).cast(TOTAL_DECIMAL)


def rounded(total: str | Column, places: int = 2) -> Column:
    """Round an exact total half away from zero and return it as a double."""
    return F.round(_col(total), places).cast("double")


def as_double(total: str | Column) -> Column:
    """An exact total as a double, unrounded."""
    return _col(total).cast("double")


def mean(total: str | Column, non_null: str | Column) -> Column:
    """Mean as the double total over the count of non-NULL amounts."""
    return as_double(total) / F.nullif(_col(non_null), F.lit(0)).cast("double")
