"""Dense, repeatable row numbering without a single task.

``row_number()`` over an unpartitioned window moves every row into one
task, and ``monotonically_increasing_id()`` is neither dense nor stable
across partitionings. This module numbers rows 1..N in a stated order with
a plan that stays parallel:

1. Rows are range-partitioned by the order into a bounded number of
   partitions and sorted within each; large partitions spill.
2. The sorted rows are stored with their place in their partition, so the
   partition sizes and the ids are taken from the same rows.
3. Partition sizes add up to offsets (at most ``max_buckets`` rows,
   broadcast), and an id is offset plus place.

Identical rows would all fall into one range. When a sample shows a group of
them that fills a good part of a partition, copies get a running number that
takes part in the order, so the group is split like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import stored_once

_PLACE = "__place"
_BUCKET = "__bucket"
_COPIES = "__copies"
_COPY = "__copy"
_PART = "__part"

#: Rows that one task sorts without being split further.
ROWS_PER_BUCKET = 1 << 20
#: Expected sample rows of a full partition when looking for large groups of copies.
_SAMPLES_PER_BUCKET = 64
#: Bits of monotonically_increasing_id() that hold the place within the partition.
_PLACE_BITS = 33


def asc(column: str) -> Column:
    """Ascending, NULLs first (Spark's default)."""
    return F.col(column).asc_nulls_first()


def desc_nulls_last(column: str) -> Column:
    return F.col(column).desc_nulls_last()


def _as_keys(order) -> list[Column]:
    return [asc(k) if isinstance(k, str) else k for k in order]


def number_rows(
    df: DataFrame,
    order,
    id_col: str = "row_id",
    *,
    collapse_duplicates: bool = True,
    start: int = 1,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = 4096,
    n_rows: int | None = None,
    keep: tuple[str, ...] | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows start, start+1, ... in ``order``.

    ``order`` lists column names or sort expressions. Rows that tie on the
    whole order are interchangeable only if they are identical; with
    ``collapse_duplicates=False`` the caller promises that rows are
    distinct on the order (e.g. one row per customer), which skips the
    search for large groups of copies. The id column is placed first.

    ``n_rows`` may pass a known row count (or an upper bound) of ``df`` to
    save counting it; it only sizes the partitions. ``keep`` names the columns
    to return, so that those needed for the order alone are not stored.
    """
    keys, cols = _as_keys(order), list(keep or df.columns)
    if n_rows is None:
        n_rows = df.count()
    buckets = min(max_buckets, -(-n_rows // rows_per_bucket))
    if buckets <= 1:
        # No more rows than one task of the parallel plan would sort.
        place = F.row_number().over(Window.orderBy(*keys)).cast("long")
        return df.select((place + F.lit(start - 1)).alias(id_col), *cols)

    if collapse_duplicates and _has_large_group(df, n_rows // buckets):
        df, keys = _numbered_copies(df, buckets, rows_per_bucket), keys + [asc(_COPY)]
    ranges = df.repartitionByRange(buckets, *keys).sortWithinPartitions(*keys)
    placed = stored_once(ranges.select(F.monotonically_increasing_id().alias(_PLACE), *cols), "numbering")
    placed = placed.withColumn(_BUCKET, F.shiftright(_PLACE, _PLACE_BITS))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(_BUCKET).agg(F.count("*").alias("__n")).select(
        _BUCKET, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    place = F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return placed.join(F.broadcast(offsets), _BUCKET).select(
        (F.col("__offset") + place + F.lit(start)).alias(id_col), *cols
    )


def _has_large_group(df: DataFrame, bucket_rows: int) -> bool:
    """Whether a sample suggests that identical rows fill half a partition or more."""
    fraction = min(1.0, _SAMPLES_PER_BUCKET / bucket_rows)
    groups = df.sample(False, fraction, seed=7).groupBy(*df.columns).agg(F.count("*").alias(_COPIES))
    largest = groups.agg(F.max(_COPIES)).first()[0] or 0
    return largest >= max(2.0, fraction * bucket_rows / 2)


def _numbered_copies(df: DataFrame, tasks: int, chunk: int) -> DataFrame:
    """``df`` with the copies of each row numbered from 0, generated in chunks spread over ``tasks``."""
    groups = df.groupBy(*df.columns).agg(F.count("*").alias(_COPIES))
    last_part = F.floor((F.col(_COPIES) - 1) / F.lit(chunk)).cast("long")
    parts = groups.withColumn(_PART, F.explode(F.sequence(F.lit(0).cast("long"), last_part)))
    first = F.col(_PART) * F.lit(chunk)
    last = F.least(F.col(_COPIES), first + F.lit(chunk)) - 1
    return parts.repartition(tasks, _PART, *df.columns).select(*df.columns, F.explode(F.sequence(first, last)).alias(_COPY))


# Group tables up to this many rows are broadcast to the rows they label.
MAX_BROADCAST_GROUPS = 100_000


def group_count(df: DataFrame, partition_cols: list[str]) -> int:
    """Number of distinct groups (a cheap aggregate with map-side combine)."""
    return df.select(*partition_cols).distinct().count()


def number_within(
    df: DataFrame,
    partition_cols: list[str],
    order,
    id_col: str = "rank",
    n_groups: int | None = None,
    n_rows: int | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    **kwargs,
) -> DataFrame:
    """Number rows 1..n within each group of ``partition_cols``.

    When one task could sort all rows, a window per group does. Beyond that,
    a global numbering over (group, order) less the first id of each
    group, so a large group is still split over tasks. The per-group table
    is broadcast when it has at most ``MAX_BROADCAST_GROUPS`` rows (counted
    unless ``n_groups`` is given), so rows of a big group are not shuffled
    into one task to get it.
    """
    if n_rows is None:
        n_rows = df.count()
    if n_rows <= rows_per_bucket:
        within = Window.partitionBy(*partition_cols).orderBy(*_as_keys(order))
        return df.select(F.row_number().over(within).cast("long").alias(id_col), *df.columns)
    keys = [asc(c) for c in partition_cols] + _as_keys(order)
    g = number_rows(df, keys, "__gid", n_rows=n_rows, rows_per_bucket=rows_per_bucket, **kwargs)
    firsts = g.groupBy(*partition_cols).agg(F.min("__gid").alias("__gfirst")).select(
        *[F.col(c).alias(f"__p_{c}") for c in partition_cols], "__gfirst"
    )
    if n_groups is None:
        n_groups = group_count(df, partition_cols)
    if n_groups <= MAX_BROADCAST_GROUPS:
        firsts = F.broadcast(firsts)
    joined = g.join(firsts, [F.col(c).eqNullSafe(F.col(f"__p_{c}")) for c in partition_cols])
    return joined.select(
        (F.col("__gid") - F.col("__gfirst") + F.lit(1)).alias(id_col),
        *df.columns,
    )


def tile_of_rank(rank: Column, n: Column, tiles: int) -> Column:
    """Exact n-tile of a 1-based rank among n rows, as SQL ``ntile`` assigns.

    With q = n div k, m = n mod k and b = m(q+1), the first m tiles hold
    q+1 rows and the rest q rows.
    """
    k = F.lit(tiles)
    q = F.floor(n / k)
    m = n - q * k
    b = m * (q + 1)
    early = F.floor((rank - 1) / (q + 1)) + 1
    late = m + F.floor((rank - 1 - b) / F.greatest(q, F.lit(1))) + 1
    return F.when(rank <= b, early).otherwise(late).cast("int")
