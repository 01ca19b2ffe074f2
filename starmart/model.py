"""The card warehouse's dimensional model, declared once.

Natural-key dimensions are the distinct attribute rows of the records that
carry their key; a key with several attribute rows keeps all of them, so
reports that join through such a dimension count a record once per row
(fan-out). The card dimension numbers distinct card triples with a dense
surrogate key, and the calendar dimension derives from the transaction
time.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Dimension:
    """A dimension table: its name, key column and attribute columns."""

    table: str
    key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key,) + self.attributes


CUSTOMERS = Dimension("DimCustomers", "pid", ("pname", "age", "gender"))
TRANS_TYPES = Dimension("DimTransTypes", "ttc", ("trans_type",))
MERCHANTS = Dimension("DimMerchants", "mcc", ("merchant_city",))
# Cards keyed by their surrogate key (used when reporting from a stored star).
CARDS = Dimension("DimCards", "cid", ("cardno", "card_brand", "card_type"))

NATURAL_DIMENSIONS: tuple[Dimension, ...] = (CUSTOMERS, TRANS_TYPES, MERCHANTS)

# Attributes computed from the transaction time rather than joined.
CALENDAR_ATTRIBUTES = ("date_key", "date", "year", "quarter", "month", "month_name", "day")
