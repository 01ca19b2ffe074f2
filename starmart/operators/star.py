"""Split flat records into a star: one fact and five dimensions.

The fact keeps one row per record (repeated records included), swaps the
card triple for the card surrogate key and computes the date key from the
time, so only the card lookup is a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.model import CUSTOMERS, MERCHANTS, NATURAL_DIMENSIONS, TRANS_TYPES, Dimension
from starmart.operators.dimensions import (
    card_dimension,
    check_conflicts,
    date_dimension,
    natural_dimension,
)
from starmart.operators.numbering import number_rows
from starmart.operators.skew import TASK_ROWS, HotKeys, frequent_keys_by_column_set, salted_join, translate_keys
from starmart.schema import CARD_TRIPLE, FACT_COLUMNS, FLAT_COLUMNS, TID_ORDER
from starmart.session import stored_once


#: Columns of the flat records that the fact is made of.
FACT_INPUT = ("pid", *CARD_TRIPLE, "tdate", "amount", "ttc", "mcc")


def number_records(flat: DataFrame, **numbering) -> DataFrame:
    """Give every record a dense ``tid`` 1..N in time order, as first column.

    Ties are broken by the other columns, so only identical records tie and
    those are interchangeable; the result does not depend on partitioning.
    """
    cols = [c for c in FLAT_COLUMNS if c in flat.columns]
    return number_rows(flat.select(*cols), list(TID_ORDER), "tid", **numbering)


def card_match(left: DataFrame, cards: DataFrame, null_safe: bool = False):
    """Join condition of records to the card dimension on the card triple.

    By default a NULL attribute never matches, so an incomplete triple gets
    no card; ``null_safe`` lets NULL match NULL.
    """
    if null_safe:
        return [left[c].eqNullSafe(cards[c]) for c in CARD_TRIPLE]
    return [left[c] == cards[c] for c in CARD_TRIPLE]


def build_fact(
    numbered: DataFrame, cards: DataFrame, null_safe: bool = False, hot_triples: HotKeys | None = None
) -> DataFrame:
    """Fact rows from numbered records and the card dimension.

    A left join keeps every record. With ``hot_triples`` (card triples that
    hold a large share of the records, see :func:`hot_keys`) those cards are
    spread over many tasks by a salted join instead of one.
    """
    c = cards.select("cid", *CARD_TRIPLE)
    if hot_triples is None:
        joined = numbered.join(c, card_match(numbered, c, null_safe), "left")
        cid = c["cid"]
    else:
        joined = salted_join(numbered, c, list(CARD_TRIPLE), "left", "tid", hot_triples, null_safe=null_safe)
        cid = F.col("cid")
    return joined.select(
        F.col("tid"),
        F.col("pid"),
        cid,
        F.col("ttc"),
        F.col("mcc"),
        cal.date_key(F.col("tdate")).alias("date_key"),
        F.col("tdate"),
        F.col("amount"),
    )


def hot_keys(flat: DataFrame, n_rows: int | None = None, task_rows: int = TASK_ROWS) -> dict[str, HotKeys]:
    """Join keys of the records that hold more rows than one task should, by key name.

    Taken from one bounded sample; used to salt record-level joins. Small
    inputs have none and take no sample.
    """
    sets = {"triple": list(CARD_TRIPLE), "pid": ["pid"], "ttc": ["ttc"], "mcc": ["mcc"]}
    return dict(zip(sets, frequent_keys_by_column_set(flat, list(sets.values()), n_rows, task_rows)))


@dataclass
class Star:
    """The six star tables as DataFrames."""

    fact: DataFrame
    customers: DataFrame
    dates: DataFrame
    trans_types: DataFrame
    cards: DataFrame
    merchants: DataFrame
    hot: dict[str, HotKeys] | None = None

    def tables(self) -> dict[str, DataFrame]:
        """Tables by their written names, in writing order."""
        return {
            "Fact": self.fact,
            "DimCustomers": self.customers,
            "DimDate": self.dates,
            "DimTransTypes": self.trans_types,
            "DimCards": self.cards,
            "DimMerchants": self.merchants,
        }

    def dimensions(self) -> dict[str, DataFrame]:
        return {k: v for k, v in self.tables().items() if k != "Fact"}


def build_star(flat: DataFrame, on_conflict: str | None = None, null_safe: bool = False, **numbering) -> Star:
    """Split flat records into the whole star.

    ``on_conflict`` says what happens to natural keys with several attribute
    rows: "keep" keeps all and warns, "error" fails before building, "latest"
    keeps the latest record's attributes, None keeps all without checking.
    """
    if on_conflict in ("keep", "error"):
        check_conflicts(flat, on_conflict)
    numbering.setdefault("n_rows", flat.count())
    hot = hot_keys(flat, numbering["n_rows"])
    cards = card_dimension(flat, **numbering)
    numbered = number_records(flat, keep=FACT_INPUT, **numbering)
    return Star(
        hot=hot,
        fact=build_fact(numbered, cards, null_safe, hot["triple"]).select(*FACT_COLUMNS),
        customers=natural_dimension(flat, CUSTOMERS, on_conflict),
        dates=date_dimension(flat),
        trans_types=natural_dimension(flat, TRANS_TYPES, on_conflict),
        cards=cards.select("cid", *CARD_TRIPLE),
        merchants=natural_dimension(flat, MERCHANTS, on_conflict),
    )


def join_back(star: Star) -> DataFrame:
    """Each fact row joined to every dimension row with an equal key.

    NULL keys match nothing and give NULL attributes; a key with k rows
    repeats the fact row k times. On conflict-free, NULL-free input this
    returns the flat records plus tid. Keys found hot when the star was
    built are spread by salted joins. A key's rows are joined as one list and
    unfolded at the end, so that no join shuffles the repeated fact rows.
    """
    hot = star.hot or {}
    f = star.fact.select(*FACT_COLUMNS)
    ca = star.cards.select("cid", *CARD_TRIPLE)
    hot_cids = translate_keys(ca, list(CARD_TRIPLE), hot.get("triple", {}), "cid")
    j = salted_join(f, ca, ["cid"], "left", "tid", hot_cids)
    tables = {TRANS_TYPES: star.trans_types, MERCHANTS: star.merchants, CUSTOMERS: star.customers}
    for dim, table in tables.items():
        j = salted_join(j, _rows_by_key(table, dim), [dim.key], "left", "tid", hot.get(dim.key, {})).drop(f"__r_{dim.key}")
    for dim in tables:
        j = j.withColumn(dim.table, F.explode_outer(dim.table))
    attributes = {a: F.col(f"{dim.table}.{a}").alias(a) for dim in tables for a in dim.attributes}
    return j.select(*[attributes.get(c, c) for c in ("tid", *FLAT_COLUMNS)])


def _rows_by_key(table: DataFrame, dim: Dimension) -> DataFrame:
    """The attribute rows of each key as one list, named like the table. Stored, so that Spark knows which tables are small."""
    rows = F.collect_list(F.struct(*dim.attributes)).alias(dim.table)
    return stored_once(table.where(F.col(dim.key).isNotNull()).groupBy(dim.key).agg(rows), "rows-by-key")


def dimension_counts(flat: DataFrame) -> DataFrame:
    """Row count of each of the five dimensions of flat records, as one small table. Nothing is numbered or stored for it."""
    order = ["DimCustomers", "DimTransTypes", "DimMerchants", "DimCards", "DimDate"]
    dims = {d.table: natural_dimension(flat, d) for d in NATURAL_DIMENSIONS}
    dims |= {"DimCards": flat.select(*CARD_TRIPLE).distinct(), "DimDate": date_dimension(flat)}
    parts = [
        dims[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name in order
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
