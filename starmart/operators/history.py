"""Attributes as they were at a given time: dated versions and as-of joins.

A key's records are ordered by time, so a key that holds a large share of all records
would be sorted in one task. Hot keys are therefore cut into slices of time, each of them
a group of its own, and what a slice needs from those before it is carried over in a
table of one row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.dimensions import latest_order
from starmart.operators.skew import TASK_ROWS, HotKeys, frequent_keys, with_salts
from starmart.session import stored_once

SLICE, SLICES = "__slice", "__slices"
_VALUES = "__values"


def in_time_slices(df: DataFrame, keys: list[str], hot: HotKeys, span: tuple, time: str = "tdate") -> DataFrame:
    """``df`` with the number of time slices of each row's key and the slice, from 0, that the row falls in.

    ``span`` holds the earliest and the latest time in microseconds. Rows of
    equal time share a slice. Keys that are not hot have one.
    """
    salted = with_salts(df, keys, hot).withColumnRenamed("__salts", SLICES)
    if not hot:
        return salted.withColumn(SLICE, F.lit(0))
    first, last = span
    part = (_micros(time) - F.lit(first)) / F.lit(float(last - first + 1))
    inside = F.least(F.greatest(F.floor(part * F.col(SLICES)), F.lit(0)), F.col(SLICES) - 1)
    return salted.withColumn(SLICE, F.coalesce(inside, F.lit(0)).cast("int"))


def _micros(time: str) -> Column:
    return F.unix_micros(F.col(time).cast("timestamp"))


def time_span(df: DataFrame, hot: HotKeys, time: str = "tdate") -> tuple:
    """Earliest and latest time in microseconds, looked up only if there are hot keys to cut."""
    return tuple(df.agg(F.min(_micros(time)), F.max(_micros(time))).first()) if hot else (0, 0)


def _changes(rows: DataFrame, *group: str) -> DataFrame:
    """Rows whose values differ from those of the row before them in time."""
    before = F.lag(_VALUES).over(Window.partitionBy(*group).orderBy("tdate"))
    return rows.withColumn("__before", before).where(F.col("__before").isNull() | (F.col("__before") != F.col(_VALUES))).drop("__before")


def _last_values(flat: DataFrame, key: str, attributes: tuple[str, ...] | list[str]) -> DataFrame:
    """The attributes of each key and time, of the last record in transaction order.

    That order needs all columns, so it is used only where attributes differ at one time. Stored, as
    Spark then knows that those are few.
    """
    values = F.struct(*[F.col(a) for a in attributes])
    found = stored_once(flat.groupBy(key, "tdate").agg(F.min(values).alias(_VALUES), F.max(values).alias("__other")), "values-by-time")
    differ = ~F.col(_VALUES).eqNullSafe(F.col("__other"))
    unclear = stored_once(found.where(differ).select(F.col(key).alias("__of"), F.col("tdate").alias("__at")), "unclear-times")
    records = flat.join(unclear, (F.col(key) == F.col("__of")) & F.col("tdate").eqNullSafe(F.col("__at")), "left_semi")
    last = records.groupBy(key, "tdate").agg(F.max_by(values, latest_order()).alias(_VALUES))
    return found.where(~differ).drop("__other").unionByName(last)


def dated_versions(
    flat: DataFrame, key: str, attributes: tuple[str, ...] | list[str], hot: HotKeys | None = None, undated: bool = False
) -> DataFrame:
    """A key's attributes with the time from which they hold: key, attributes, valid_from.

    Of records with equal key and time the last in transaction order counts.
    A version is a longest run of equal attributes (NULL equals NULL); going
    back to earlier ones starts a new version. Records without key or time
    give none, but with ``undated`` a key that has no dated records gets one version, without a time.
    """
    at_once = _last_values(flat.where(F.col(key).isNotNull()), key, attributes)
    dated = at_once.where(F.col("tdate").isNotNull())
    if hot:
        sliced = in_time_slices(dated, [key], hot, time_span(flat, hot))
        dated = _changes(sliced, key, SLICE).drop(SLICE, SLICES)
    versions = _changes(dated, key)
    if undated:
        versions = versions.unionByName(at_once.where(F.col("tdate").isNull()).join(dated.select(key).distinct(), key, "left_anti"))
    return versions.select(key, *[F.col(f"{_VALUES}.{a}").alias(a) for a in attributes], F.col("tdate").alias("valid_from"))


def version_history(versions: DataFrame, key: str) -> DataFrame:
    """Dated versions numbered 1, 2, ... per key, each valid until the next one begins."""
    order = Window.partitionBy(key).orderBy("valid_from")
    attributes = [c for c in versions.columns if c not in (key, "valid_from")]
    return versions.select(
        key, F.row_number().over(order).alias("version"), *attributes, "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, row_id: str, hot: HotKeys | None = None, time: str = "tdate"
) -> DataFrame:
    """``facts`` with the attributes of the latest version of their key that began no later than the fact.

    ``versions`` has the key, attributes and ``valid_from``, one row per key
    and time. A fact without key or time, or earlier than all versions, gets
    NULLs. Facts and versions are sorted together, so no pairs are formed.
    ``row_id`` is a unique column of the facts, by which those without a key are spread.
    """
    hot = hot or {}
    attributes = [c for c in versions.columns if c not in (key, "valid_from")]
    facts_kept, span = list(facts.columns), time_span(facts, hot, time)
    left = in_time_slices(facts, [key], hot, span, time)
    spread = F.pmod(F.xxhash64(row_id), F.lit(1 << 20)).cast("int")
    left = left.withColumn(SLICE, F.when(F.col(key).isNull() | F.col(time).isNull(), spread).otherwise(F.col(SLICE)))
    held = versions.select(F.col(key).cast(facts.schema[key].dataType).alias(key), F.col("valid_from").alias(time), F.struct(*attributes).alias(_VALUES))
    right = in_time_slices(held.where(F.col(key).isNotNull() & F.col(time).isNotNull()), [key], hot, span, time)

    both = left.withColumn("__fact", F.lit(True)).unionByName(right.withColumn("__fact", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy(key, SLICE).orderBy(time, "__fact").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn(_VALUES, F.last(_VALUES, ignorenulls=True).over(so_far)).where("__fact")
    if hot:
        found = _carry_over(found, right, key, time)
    return found.select(*facts_kept, *[F.col(f"{_VALUES}.{a}").alias(a) for a in attributes])


def _carry_over(found: DataFrame, right: DataFrame, key: str, time: str) -> DataFrame:
    """Fill in what a slice inherits: the last version of the slices before it. One row per slice of a hot key, so it is broadcast."""
    cut = right.where(F.col(SLICES) > 1)
    lasts = cut.groupBy(key, SLICE).agg(F.max_by(_VALUES, time).alias("__last"))
    every = cut.select(key, F.explode(F.sequence(F.lit(0), F.col(SLICES) - 1)).alias(SLICE)).distinct()
    before = Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    inherited = every.join(lasts, [key, SLICE], "left").select(
        F.col(key).alias("__key"), F.col(SLICE).alias("__of"), F.last("__last", ignorenulls=True).over(before).alias("__inherited"))
    same = (F.col(key) == F.col("__key")) & (F.col(SLICE) == F.col("__of")) & F.col(time).isNotNull()
    return found.join(F.broadcast(inherited), same, "left").withColumn(_VALUES, F.coalesce(_VALUES, "__inherited"))


def hot_in(df: DataFrame, key: str, n_rows: int | None = None, task_rows: int = TASK_ROWS) -> HotKeys:
    """Values of a key that hold more records than one task should sort; NULL is not one."""
    return {k: n for k, n in frequent_keys(df.where(F.col(key).isNotNull()), [key], n_rows, task_rows).items()}
