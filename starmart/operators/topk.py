"""Top-k rows per group without sorting a whole group in one task.

Stage one ranks within (group, spread bucket) and keeps k rows of each
bucket; stage two ranks the at most k x buckets survivors of each group.
A group with many rows is therefore sorted in many tasks, and the final
window sees a bounded number of rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_within(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    spread_by: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` (ties broken by ``order`` itself).

    ``order`` must be a total order within a group for repeatable results.
    ``spread_by`` names a column used to split large groups over buckets.
    """
    if spread_by is not None and buckets > 1:
        bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
        staged = df.withColumn("__spread", bucket)
        w1 = Window.partitionBy(*group, "__spread").orderBy(*order)
        df = staged.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k).drop("__r1", "__spread")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
