"""Value concentration: entities ranked by spend into n-tiles.

Ranking uses the distributed numbering of :mod:`numbering` instead of an
unpartitioned window, and tiles are derived from the rank and the entity
count exactly as SQL ``ntile`` assigns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.operators.numbering import (
    MAX_BROADCAST_GROUPS,
    asc,
    desc_nulls_last,
    group_count,
    number_rows,
    number_within,
    tile_of_rank,
)
from starmart.operators.summary import measures
from starmart.session import stored_once


def entity_totals(records: DataFrame, key: str = "pid", extra_keys: list[str] | None = None) -> DataFrame:
    """Rows (n) and exact value (v, decimal; NULL when no amount) per entity."""
    keys = (extra_keys or []) + [key]
    n, value, _ = measures(records)
    return records.groupBy(*keys).agg(n.alias("n"), value.alias("v"))


def assign_tiles(totals: DataFrame, key: str = "pid", tiles: int = 10, **numbering) -> DataFrame:
    """Add ``rank`` (v descending, NULL last, ties by key) and ``Decile``.

    The totals are stored first, as counting and ranking both read them.
    """
    totals = stored_once(totals, "totals")
    n = totals.count()
    ranked = number_rows(
        totals, [desc_nulls_last("v"), asc(key)], "rank", collapse_duplicates=False, n_rows=n, **numbering
    )
    return ranked.withColumn("Decile", tile_of_rank(F.col("rank"), F.lit(n), tiles))


def assign_tiles_within(totals: DataFrame, group: list[str], key: str = "pid", tiles: int = 10, **numbering) -> DataFrame:
    """Tiles computed separately within each group (e.g. per year).

    Group sizes are a small table (one row per group), broadcast to the
    ranked rows when it is small enough, so a big group is not gathered in
    one task. The totals are stored first, as each of these steps reads them.
    """
    totals = stored_once(totals, "totals")
    n_groups = group_count(totals, group)
    ranked = number_within(
        totals, group, [desc_nulls_last("v"), asc(key)], "rank",
        n_groups=n_groups, collapse_duplicates=False, **numbering,
    )
    sizes = totals.groupBy(*group).agg(F.count(F.lit(1)).alias("__size")).select(
        *[F.col(g).alias(f"__s_{g}") for g in group], "__size"
    )
    if n_groups <= MAX_BROADCAST_GROUPS:
        sizes = F.broadcast(sizes)
    joined = ranked.join(sizes, [F.col(g).eqNullSafe(F.col(f"__s_{g}")) for g in group]).drop(
        *[f"__s_{g}" for g in group]
    )
    return joined.withColumn("Decile", tile_of_rank(F.col("rank"), F.col("__size"), tiles)).drop("__size")


def tile_summary(tiled: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per tile: NumCustomers, TotalTransactions, TotalTransactionValue (double)."""
    keys = (group or []) + ["Decile"]
    return tiled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("NumCustomers"),
        F.sum("n").cast("bigint").alias("TotalTransactions"),
        money.resum("v").alias("__value"),
    )


def with_share(summary: DataFrame) -> DataFrame:
    """Each tile's share of the value of all tiles (at most ``tiles`` rows)."""
    everything = Window.partitionBy()
    total = F.sum("__value").over(everything)
    return summary.withColumn(
        "ShareOfTotalValue",
        money.as_double("__value") / F.nullif(money.as_double(total), F.lit(0.0)),
    )
