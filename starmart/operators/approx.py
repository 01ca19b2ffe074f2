"""Approximate and sampled summaries for very large inputs.

* distinct counts: HyperLogLog sketches (exact for small counts);
* quantiles: Spark's percentile sketch with a stated rank accuracy;
* n-tiles from approximate cut points instead of an exact ranking;
* heavy hitters: mergeable Misra-Gries summaries, one bounded pass;
* Bernoulli sampling with scaled-up estimates.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.session import fresh_dir


def distinct_estimate(df: DataFrame, by: list[str | Column], column: str, lg_k: int = 14) -> DataFrame:
    """HLL estimate of distinct non-NULL ``column`` per group (column ``approx_distinct``).

    With ``lg_k`` = 14 the relative standard error is about 0.8 %, and the
    sketch is exact for small counts. Groups with no value get 0.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))
    return df.groupBy(*by).agg(F.coalesce(est, F.lit(0)).cast("double").alias("approx_distinct"))


def quantiles(df: DataFrame, by: list[str | Column], column: str, probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group, as columns ``q0``, ``q1``, ...

    A quantile's rank error is at most n / ``accuracy``, so groups under
    ``accuracy`` rows get the exact value at position ceil(q n).
    """
    p = F.percentile_approx(F.col(column), probs, accuracy)
    out = df.groupBy(*by).agg(p.alias("__q"))
    return out.select(*[c for c in out.columns if c != "__q"], *[F.col("__q")[i].alias(f"q{i}") for i in range(len(probs))])


def approximate_tiles(totals: DataFrame, value: str = "v", tiles: int = 10, accuracy: int = 10000) -> DataFrame:
    """Tiles from approximate cut points: tile 1 holds the largest values.

    ``tiles - 1`` cut points come from one percentile sketch over all
    values (a bounded aggregate); they are then fixed as literals and each
    row is placed by comparison, so no ranking or sort is needed.
    """
    probs = [1.0 - k / tiles for k in range(1, tiles)]
    cuts = totals.agg(F.percentile_approx(F.col(value), probs, accuracy)).first()[0] or []
    tile = F.lit(1)
    for c in cuts:
        tile = tile + F.when(F.col(value) < F.lit(c), 1).otherwise(0)
    return totals.withColumn("Decile", tile.cast("int"))


def _misra_gries(column: str, k: int):
    """Per-partition Misra-Gries summary with at most k counters kept between batches.

    Each Arrow batch is counted with ``value_counts`` and added to the
    counters; when more than k remain, the (k+1)-th largest count is
    subtracted from all and non-positive counters are dropped. Emits (key,
    count) for surviving counters and one row with a NULL key carrying the
    partition's row total.
    """

    def summarise(batches):
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            total += len(pdf)
            counters = counters.add(pdf[column].value_counts(), fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        keys = pd.array(list(counters.index) + [None], dtype="Int64")
        counts = pd.array(list(counters.values) + [total], dtype="int64")
        yield pd.DataFrame({"key": keys, "count": counts})

    return summarise


def heavy_hitters(df: DataFrame, column: str, support: float = 0.015, k: int = 1000) -> DataFrame:
    """Keys holding at least ``support`` of the non-NULL rows, with estimated counts.

    Misra-Gries summaries of k counters are built per partition in one pass
    and merged (sum, then subtract the (k+1)-th largest), which undercounts
    any key by at most N / (k + 1). Output: key, est_records.
    """
    keyed = df.where(F.col(column).isNotNull()).select(F.col(column).cast("long").alias(column))
    summaries = keyed.mapInPandas(_misra_gries(column, k), "key long, count long")
    folder = fresh_dir(df.sparkSession, "heavy-hitters")
    summaries.groupBy("key").agg(F.sum("count").alias("count")).write.parquet(folder)
    merged = df.sparkSession.read.parquet(folder)
    total = merged.where(F.col("key").isNull()).first()
    n = total["count"] if total is not None else 0
    counters = merged.where(F.col("key").isNotNull())
    top = counters.orderBy(F.col("count").desc()).limit(k + 1).collect()
    cut = top[k]["count"] if len(top) > k else 0
    est = F.col("count") - F.lit(cut)
    return counters.select(F.col("key"), est.cast("double").alias("est_records")).where(
        F.col("est_records") >= F.lit(support * n)
    )


def sampled_sums(df: DataFrame, by: list[Column], fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample of rows, scaled up: est_transactions and est_value per group."""
    scale = 1.0 / fraction
    s = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    out = s.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), money.exact_sum("amount").alias("__v"))
    names = [c for c in out.columns if c not in ("__n", "__v")]
    return out.select(
        *names,
        (F.col("__n") * F.lit(scale)).cast("double").alias("est_transactions"),
        (F.coalesce(money.as_double("__v"), F.lit(0.0)) * F.lit(scale)).alias("est_value"),
    )
