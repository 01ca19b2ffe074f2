"""One summary operator for star reports: attributes, measures, cube or not.

Reports join the fact to dimensions and aggregate. Joining first and then
aggregating moves every record through every join (and, for a cube,
expands it eight times). Here the records are first aggregated to the
finest grain the report needs, keyed by the dimension keys, and only those
partial sums are joined to the dimensions.

Natural-key dimensions may hold several attribute rows per key; a record
is then counted once per row (fan-out). That is kept exactly by joining
each partial row to a per-(key, attributes) weight, the number of
dimension rows that share those attributes, and multiplying counts and
sums by it. NULL or unmatched keys give NULL attributes with weight 1.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.functions import money
from starmart.model import CALENDAR_ATTRIBUTES, NATURAL_DIMENSIONS, Dimension
from starmart.operators.dimensions import natural_dimension
from starmart.schema import CARD_TRIPLE

N = "__n"          # rows
S = "__s"          # exact sum of amounts
NN = "__nn"        # non-NULL amounts


@dataclass
class StarView:
    """Records with their dimension tables, the input of every report.

    ``records`` holds the fact-level columns (keys, ``tdate``, ``amount`` and
    any attributes carried on the record); ``dimensions`` maps each
    dimension to its table of attribute rows. Records may be summed up
    beforehand (see :func:`measures`).
    """

    records: DataFrame
    dimensions: dict[Dimension, DataFrame] = field(default_factory=dict)

    @classmethod
    def from_flat(cls, flat: DataFrame) -> "StarView":
        """Reports straight from flat records, without materialising the star.

        Card attributes are the record's own when the whole triple is
        present (the fact's card lookup would fail otherwise), so the card
        dimension needs no join.
        """
        complete = F.lit(True)
        for c in CARD_TRIPLE:
            complete = complete & F.col(c).isNotNull()
        records = flat.select(
            "pid", "ttc", "mcc", "tdate", "amount",
            *[F.when(complete, F.col(c)).alias(c) for c in CARD_TRIPLE],
        )
        dims = {d: natural_dimension(flat, d) for d in NATURAL_DIMENSIONS}
        return cls(records, dims)

    def _source(self, attr: str) -> Dimension | None:
        if attr in self.records.columns:
            return None
        for d in self.dimensions:
            if attr in d.attributes:
                return d
        if attr in CALENDAR_ATTRIBUTES:
            return None
        raise ValueError(f"unknown attribute {attr!r}")


def measures(records: DataFrame) -> tuple[Column, Column, Column]:
    """Aggregates for the rows, exact value and non-NULL amounts of records.

    ``records`` may also be partial sums of records: rows that hold __n, __s and __nn.
    """
    if N in records.columns:
        return F.sum(N), money.resum(S), F.sum(NN)
    return F.count(F.lit(1)), money.exact_sum("amount"), F.count("amount")


def _row_attr(records: DataFrame, attr: str) -> Column:
    if attr in records.columns:
        return F.col(attr)
    fn = {
        "date_key": cal.date_key, "date": cal.calendar_date, "year": cal.year,
        "quarter": cal.quarter, "month": cal.month, "month_name": cal.month_name, "day": cal.day,
    }[attr]
    return fn("tdate")


def partial_sums(view: StarView, by: list[str], where: Column | None = None) -> DataFrame:
    """Partial aggregates at the finest grain of ``by``, with fan-out applied.

    Columns: the ``by`` attributes, __n (rows), __s (exact sum), __nn
    (non-NULL amounts), already multiplied by fan-out weights.
    """
    recs = view.records if where is None else view.records.where(where)
    dims_needed: dict[Dimension, list[str]] = {}
    row_attrs: list[str] = []
    for a in by:
        d = view._source(a)
        if d is None:
            row_attrs.append(a)
        else:
            dims_needed.setdefault(d, []).append(a)

    n, total, non_null = measures(recs)
    pre = recs.groupBy(
        *[_row_attr(recs, a).alias(a) for a in row_attrs],
        *[F.col(d.key).alias(f"__key_{d.key}") for d in dims_needed],
    ).agg(n.alias(N), total.alias(S), non_null.alias(NN))

    weight = F.lit(1).cast("long")
    for d, attrs in dims_needed.items():
        table = view.dimensions[d]
        w = table.groupBy(d.key, *attrs).agg(F.count(F.lit(1)).alias(f"__w_{d.key}"))
        pre = pre.join(w, pre[f"__key_{d.key}"] == w[d.key], "left").drop(w[d.key])
        weight = weight * F.coalesce(F.col(f"__w_{d.key}"), F.lit(1).cast("long"))

    return pre.select(
        *by,
        (F.col(N) * weight).alias(N),
        (F.col(S) * weight).cast(money.TOTAL_DECIMAL).alias(S),
        (F.col(NN) * weight).alias(NN),
    )


def summarize(
    view: StarView,
    by: list[str],
    where: Column | None = None,
    grouping: str = "group",
    grouping_id: str | None = None,
) -> DataFrame:
    """Aggregate records by attributes, through the dimensions that hold them.

    Returns the ``by`` columns plus __n, __s, __nn (see :func:`partial_sums`).
    ``grouping`` is "group", "cube" or "rollup"; ``grouping_id`` names an
    optional column holding Spark's grouping id (bit set = aggregated away).
    ``where`` filters records (not dimensions) before anything else, so a
    time-range filter reaches the file scan.
    """
    parts = partial_sums(view, by, where)
    if grouping == "group":
        g = parts.groupBy(*by)
    elif grouping == "cube":
        g = parts.cube(*by)
    elif grouping == "rollup":
        g = parts.rollup(*by)
    else:
        raise ValueError("grouping must be group, cube or rollup")
    aggs = [F.sum(N).alias(N), money.resum(S).alias(S), F.sum(NN).alias(NN)]
    if grouping_id is not None:
        aggs.append(F.grouping_id().cast("int").alias(grouping_id))
    return g.agg(*aggs)
