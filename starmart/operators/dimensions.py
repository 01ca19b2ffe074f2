"""Dimension tables from flat records.

All dimensions are whole-row distincts (NULLs equal, text exact), which
Spark plans as a hash aggregate with a map-side combine, so a hot key
costs one row per task before the shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.model import NATURAL_DIMENSIONS, Dimension
from starmart.operators.numbering import number_rows
from starmart.schema import CARD_TRIPLE, TID_ORDER
from starmart.session import stored_once

log = logging.getLogger(__name__)

#: Parts that the records of one key are dealt in when its latest is looked for.
KEY_PARTS = 64


class DimensionConflictError(ValueError):
    """A dimension key carries several attribute rows under the strict option."""


def project_declared(df: DataFrame, declared: tuple[str, ...] | list[str], key: str | None = None) -> DataFrame:
    """Select the declared columns that exist in ``df``, in declared order.

    Absent attributes are skipped; an absent key column is an error, since
    every later join depends on it.
    """
    key = key if key is not None else declared[0]
    present = set(df.columns)
    if key not in present:
        raise ValueError(f"key column {key!r} is missing; columns are {df.columns}")
    return df.select(*[c for c in declared if c in present])


def natural_dimension(flat: DataFrame, dim: Dimension, on_conflict: str | None = None) -> DataFrame:
    """Distinct attribute rows of a natural-key dimension, or with "latest" one row per key."""
    if on_conflict == "latest":
        return latest_by_key(flat, dim.key, dim.attributes)
    return project_declared(flat, dim.columns, dim.key).distinct()


def card_dimension(flat: DataFrame, **numbering) -> DataFrame:
    """Distinct (cardno, card_brand, card_type) with a dense cid 1..K.

    cid follows the triple's order (NULLs first, text by UTF-8 bytes), so it
    is the same whatever the partitioning.
    """
    # Stored, as they are counted before they are numbered.
    triples = stored_once(flat.select(*CARD_TRIPLE).distinct(), "card-triples")
    numbering["n_rows"] = triples.count()
    return number_rows(triples, list(CARD_TRIPLE), "cid", collapse_duplicates=False, **numbering)


def date_dimension(flat: DataFrame, ts: str = "tdate") -> DataFrame:
    """One row per observed calendar date; a NULL time adds an all-NULL row."""
    dates = flat.select(cal.calendar_date(ts).alias("date")).distinct()
    d = F.col("date")
    return dates.select(
        cal.date_key(d).alias("date_key"),
        d,
        cal.year(d).alias("year"),
        cal.quarter(d).alias("quarter"),
        cal.month(d).alias("month"),
        cal.month_name(d).alias("month_name"),
        cal.day(d).alias("day"),
    )


def latest_order(extra_first: list[Column] | None = None) -> Column:
    """Struct whose maximum is a key's latest record.

    Greatest time first (a NULL time is earliest), ties broken by the
    record's position in transaction-id order, i.e. by the remaining
    columns, so that the result does not depend on physical row order.
    """
    parts = [F.col("tdate").alias("tdate")] + (extra_first or [])
    parts += [F.col(c).alias(c) for c in TID_ORDER[1:]]
    return F.struct(*parts)


def latest_by_key(flat: DataFrame, key: str, attributes: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per key value (NULL included) with attributes of its latest record.

    Only the records of a key's latest time are compared whole, which takes a
    sort. They are dealt out first, a key's records in parts, so that a task
    sorts its share also where very many have the same time. The times are
    stored, so that Spark knows whether they are few and need no shuffle of the records.
    """
    times = stored_once(flat.groupBy(F.col(key).alias("__of")).agg(F.max("tdate").alias("__at")), "latest-times")
    last = flat.join(times, F.col(key).eqNullSafe(F.col("__of")) & F.col("tdate").eqNullSafe(F.col("__at")), "left_semi")
    part = F.pmod(F.xxhash64(*TID_ORDER), F.lit(KEY_PARTS)).alias("__part")
    records = last.select(F.col(key).alias("__key"), part, latest_order().alias("__latest")).repartition("__key", "__part")
    latest = F.max("__latest").alias("__latest")
    return records.groupBy("__key", "__part").agg(latest).groupBy("__key").agg(latest).select(
        F.col("__key").alias(key), *[F.col(f"__latest.{a}").alias(a) for a in attributes]
    )


def key_conflicts(flat: DataFrame, dims: tuple[Dimension, ...] = NATURAL_DIMENSIONS) -> DataFrame:
    """Keys of natural dimensions that carry two or more attribute rows.

    Columns: dimension, key_value (as bigint), versions, records.
    """
    parts = []
    for d in dims:
        rows = natural_dimension(flat, d)
        versions = rows.groupBy(d.key).agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
        records = flat.groupBy(d.key).agg(F.count(F.lit(1)).alias("records"))
        joined = versions.join(records, versions[d.key].eqNullSafe(records[d.key])).select(
            F.lit(d.table).alias("dimension"),
            versions[d.key].cast("bigint").alias("key_value"),
            F.col("versions").cast("bigint").alias("versions"),
            F.col("records").cast("bigint").alias("records"),
        )
        parts.append(joined)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_keys(tables: dict[Dimension, DataFrame]) -> DataFrame:
    """Keys with two or more rows in built dimension tables: dimension, key_value, versions."""
    parts = [
        t.groupBy(d.key).agg(F.count(F.lit(1)).alias("versions")).where("versions > 1").select(
            F.lit(d.table).alias("dimension"), F.col(d.key).cast("bigint").alias("key_value"),
            F.col("versions").cast("bigint"),
        )
        for d, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_conflicts(flat: DataFrame, on_conflict: str = "keep", tables: dict[Dimension, DataFrame] | None = None) -> None:
    """Warn (``keep``) or fail (``error``) when a dimension key has several rows.

    Pass already built dimension ``tables`` to check them instead of
    deriving them from ``flat`` again.
    """
    if on_conflict not in ("keep", "error"):
        raise ValueError("on_conflict must be 'keep' or 'error'")
    if tables is None:
        tables = {d: natural_dimension(flat, d) for d in NATURAL_DIMENSIONS}
    found = conflicting_keys(tables).limit(20).collect()
    if not found:
        return
    msg = ", ".join(f"{r.dimension}[{r.key_value}]x{r.versions}" for r in found)
    if on_conflict == "error":
        raise DimensionConflictError(f"dimension keys with several attribute rows: {msg}")
    log.warning("dimension keys with several attribute rows multiply facts in reports: %s", msg)
