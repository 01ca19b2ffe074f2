"""Joins that stay balanced when one key holds a large share of the rows.

A record-level join shuffles both sides by the join key, so a key that
holds a third of all records would land in one task. Hot keys, those with
more rows than one task should hold, are found from a bounded sample of the
records, each with a number of salts that follows its estimated rows. In
the join, the records of a hot key are spread over its salts by a
row-unique column, and its dimension rows are repeated once per salt; all
other rows get salt 0. One join, no extra pass over the records, and the
repeated dimension rows number about two per task's worth of records.
Records with a NULL key never match and are spread freely.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Hot key values and the number of salts of each.
HotKeys = dict[tuple, int]

#: Records of one key that a task should hold at most.
TASK_ROWS = 4_000_000
#: Hot keys kept, the largest first; one left out holds less than 1 / MAX_HOT of the records.
MAX_HOT = 100_000
#: Expected sample rows of a key that is just hot.
_SAMPLES_PER_KEY = 100
#: Salts of records with a NULL key, which have no dimension rows to repeat.
_NULL_SALTS = 1 << 20
#: Up to this many hot values are matched by comparisons; more by a broadcast join.
_INLINE_HOT = 16

_SALT, _SALTS = "__salt", "__salts"


def frequent_keys(df: DataFrame, keys: list[str], n_rows: int | None = None, task_rows: int = TASK_ROWS) -> HotKeys:
    """Key values holding more than about ``task_rows`` rows; see :func:`frequent_keys_by_column_set`."""
    return frequent_keys_by_column_set(df, [keys], n_rows, task_rows)[0]


def frequent_keys_by_column_set(
    df: DataFrame, key_sets: list[list[str]], n_rows: int | None = None, task_rows: int = TASK_ROWS, seed: int = 11
) -> list[HotKeys]:
    """Hot values of several keys from one sample of ``df``.

    When all rows fit one task's budget nothing can be hot and no sample is
    taken. A key gets two salts per task's worth of its estimated rows, as
    salts share tasks.
    """
    if n_rows is None:
        n_rows = df.count()
    if n_rows <= task_rows:
        return [{} for _ in key_sets]
    fraction = min(1.0, _SAMPLES_PER_KEY / task_rows)
    cols = list(dict.fromkeys(c for keys in key_sets for c in keys))
    sample = df.select(*cols).sample(False, fraction, seed).persist()
    try:
        out = []
        for keys in key_sets:
            counts = sample.groupBy(*keys).agg(F.count("*").alias("__n"))
            rows = counts.where(F.col("__n") >= 0.7 * fraction * task_rows).orderBy(F.desc("__n")).limit(MAX_HOT).collect()
            out.append({tuple(r[k] for k in keys): ceil(2 * r["__n"] / (fraction * task_rows)) for r in rows})
        return out
    finally:
        sample.unpersist()


def typed_literal(value, dtype: T.DataType) -> Column:
    """A literal of exactly ``dtype`` for a value collected from a column of that type."""
    if isinstance(value, str) or value is None:
        return F.lit(value).cast(dtype)
    return F.lit(str(value)).cast(dtype)


def with_salts(df: DataFrame, keys: list[str], hot: HotKeys) -> DataFrame:
    """``df`` with the number of salts of each row's key, 1 for keys that are not hot."""
    if len(hot) > _INLINE_HOT:
        schema = T.StructType([T.StructField(f"__h_{k}", df.schema[k].dataType) for k in keys] + [T.StructField(_SALTS, T.IntegerType())])
        table = df.sparkSession.createDataFrame([(*values, n) for values, n in hot.items()], schema)
        same = [F.col(k).eqNullSafe(F.col(f"__h_{k}")) for k in keys]
        joined = df.join(F.broadcast(table), same, "left")
        return joined.select(*df.columns, F.coalesce(_SALTS, F.lit(1)).alias(_SALTS))
    salts = F.lit(1)
    for values, n in hot.items():
        match = F.lit(True)
        for k, v in zip(keys, values):
            match = match & F.col(k).eqNullSafe(typed_literal(v, df.schema[k].dataType))
        salts = F.when(match, F.lit(n)).otherwise(salts)
    return df.withColumn(_SALTS, salts)


def translate_keys(df: DataFrame, keys: list[str], hot: HotKeys, to: str) -> HotKeys:
    """The hot keys as values of column ``to`` of the dimension ``df``, which has a row per key."""
    if not hot:
        return {}
    return {(r[to],): r[_SALTS] for r in with_salts(df, keys, hot).where(F.col(_SALTS) > 1).select(to, _SALTS).collect()}


def salted_join(
    big: DataFrame, small: DataFrame, keys: list[str], how: str, unique_col: str, hot: HotKeys, null_safe: bool = False
) -> DataFrame:
    """``big`` joined to ``small`` on ``keys``, with the rows of each hot key spread over its salts.

    ``unique_col`` is a row-unique column of ``big`` (e.g. the transaction
    id), which makes the salt deterministic. Returns both sides' columns;
    ``small``'s key columns are renamed ``__r_<key>``.
    """
    salts = F.col(_SALTS)
    if not null_safe:
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        salts = F.when(any_null, F.lit(_NULL_SALTS)).otherwise(salts)
    salt = F.when(salts > 1, F.pmod(F.xxhash64(F.col(unique_col)), salts)).otherwise(F.lit(0)).cast("int")
    b = with_salts(big, keys, hot).withColumn(_SALT, salt).drop(_SALTS)
    s = with_salts(small, keys, hot).select(
        *[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in small.columns],
        F.explode(F.sequence(F.lit(0), F.col(_SALTS) - 1)).alias("__r_salt"),
    )
    cond = F.col(_SALT) == F.col("__r_salt")
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"__r_{k}")) if null_safe else F.col(k) == F.col(f"__r_{k}")
        cond = cond & eq
    return b.join(s, cond, how).drop(_SALT, "__r_salt")
