"""Calendar expressions on the transaction time.

The date key is computed from the timestamp itself, so the fact never has
to join the date dimension to get it. Timestamps are wall-clock values
(``timestamp_ntz``); no time zone shift is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts: str | Column) -> Column:
    return F.to_date(_col(ts))


def date_key(ts: str | Column) -> Column:
    """``yyyyMMdd`` as an int; NULL when the time is NULL."""
    d = calendar_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year(ts: str | Column) -> Column:
    return F.year(_col(ts)).cast("int")


def quarter(ts: str | Column) -> Column:
    return F.quarter(_col(ts)).cast("int")


def month(ts: str | Column) -> Column:
    return F.month(_col(ts)).cast("int")


def day(ts: str | Column) -> Column:
    return F.dayofmonth(_col(ts)).cast("int")


def month_name(ts_or_month: str | Column, from_month_number: bool = False) -> Column:
    """Full English month name of a time, or of a month number 1-12."""
    if from_month_number:
        names = F.array(*[F.lit(n) for n in MONTH_NAMES])
        return F.element_at(names, _col(ts_or_month).cast("int"))
    return F.date_format(_col(ts_or_month), "MMMM")
