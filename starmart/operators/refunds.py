"""The purchase that each refund most likely reverses.

It is the latest purchase of the same card at the same merchant that is at least as large as the
refund. A plain as-of join finds the latest purchase only, and a join on card and merchant would form
all pairs. Here the records of a card and merchant are sorted by time and read once. Of the purchases
so far only those that no later purchase exceeds can be the answer; they form a stack of falling
amounts, in which a refund finds its purchase by bisection.

The records of a very busy card and merchant are cut into slices of time. A refund that finds nothing in
its own slice goes on to the latest earlier one that holds a large enough purchase.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.history import SLICE, SLICES, in_time_slices, time_span
from starmart.operators.skew import TASK_ROWS, frequent_keys

PAIR = ["cardno", "mcc"]
MATCHED = "refund_tid long, purchase_tid long, purchase_amount double, purchase_date date"


def _borders(batch: pa.RecordBatch, before: tuple) -> np.ndarray:
    """Whether each row begins a new group, given the key of the row before the batch."""
    new = np.zeros(batch.num_rows, dtype=bool)
    for name in (*PAIR, SLICE):
        new[1:] |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
    new[0] = before != tuple(batch[name][0].as_py() for name in (*PAIR, SLICE))
    return new


def _latest_large_enough(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sorted records, each refund with its purchase, if there is one in its group."""
    before: tuple = ()
    sizes: list[float] = []  # of the purchases on the stack, negated, so that they rise
    stack: list[tuple] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        found = []
        columns = [batch[c].to_pylist() for c in ("tid", "amount", "date", "refund")]
        for new, tid, amount, date, refund in zip(_borders(batch, before).tolist(), *columns):
            if new:
                sizes, stack = [], []
            if refund:
                at = bisect_right(sizes, amount) - 1
                found.append((tid, *(stack[at] if at >= 0 else (None, None, None))))
            else:
                while sizes and -sizes[-1] <= amount:
                    sizes.pop()
                    stack.pop()
                sizes.append(-amount)
                stack.append((tid, amount, date))
        before = tuple(batch[name][-1].as_py() for name in (*PAIR, SLICE))
        out = list(zip(*found)) or [[]] * 4
        types = (pa.int64(), pa.int64(), pa.float64(), pa.date32())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(out, types)], names=[c.split()[0] for c in MATCHED.split(", ")])


def _matched(rows: DataFrame) -> DataFrame:
    grouped = rows.select(*PAIR, SLICE, "tdate", "refund", "tid", "amount", F.to_date("tdate").alias("date")).repartition(*PAIR, SLICE)
    return grouped.sortWithinPartitions(*PAIR, SLICE, "tdate", "refund", "tid").mapInArrow(_latest_large_enough, MATCHED)


def match_refunds(numbered: DataFrame, n_rows: int | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """One row per refund (a record of negative amount) of numbered records, with the purchase it most likely reverses.

    Columns: refund_tid, refund_amount, purchase_tid, purchase_amount,
    days_between. Of several large enough purchases the latest counts, then the
    one with the greatest tid; it may be of the same time as the refund. A
    refund without card number, merchant or time, or without such a purchase, has NULLs.
    """
    refunds = numbered.where("amount < 0").select("tid", F.col("amount").alias("refund_amount"), F.to_date("tdate").alias("refund_date"))
    known = numbered.where("cardno is not null and mcc is not null and tdate is not null and amount <> 0 and not isnan(amount)")
    hot = frequent_keys(known, PAIR, n_rows, task_rows)
    rows = in_time_slices(known.select("tid", *PAIR, "tdate", "amount", (F.col("amount") < 0).alias("refund")), PAIR, hot, time_span(known, hot))
    found = _matched(rows)
    if hot:
        found = found.where("purchase_tid is not null").unionByName(_matched(_sent_back(rows, found)))
    days = F.datediff("refund_date", "purchase_date").alias("days_between")
    return refunds.join(found.where("purchase_tid is not null"), F.col("tid") == F.col("refund_tid"), "left").select(
        F.col("tid").alias("refund_tid"), "refund_amount", "purchase_tid", "purchase_amount", days)


def _sent_back(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Refunds that found nothing in their slice, moved to the latest earlier slice with a large enough purchase, and its purchases."""
    cut = rows.where(F.col(SLICES) > 1)
    purchases = cut.where("not refund")
    largest = purchases.groupBy(*PAIR, SLICE).agg(F.max("amount").alias("most")).groupBy(*PAIR).agg(
        F.sort_array(F.collect_list(F.struct(SLICE, "most")), asc=False).alias("largest"))
    left = cut.where("refund").join(found.where("purchase_tid is null").select(F.col("refund_tid").alias("tid")), "tid", "left_semi")
    fits = F.filter("largest", lambda s: (s[SLICE] < F.col(SLICE)) & (s["most"] >= -F.col("amount")))
    moved = left.join(F.broadcast(largest), PAIR).withColumn(SLICE, F.try_element_at(fits, F.lit(1))[SLICE]).where(F.col(SLICE).isNotNull())
    return purchases.unionByName(moved.select(*purchases.columns))
