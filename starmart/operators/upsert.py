"""Merging new records into stored dimensions and facts.

Existing surrogate keys never change: new keys continue after the largest
existing one, numbered by the distributed numbering in a stated order. The
largest key is a single aggregate value. Writes only add files: new rows,
or new versions of changed rows, of which readers take the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.dimensions import latest_order
from starmart.operators.numbering import number_rows
from starmart.schema import FLAT_COLUMNS

REGISTRY_COLUMNS = ("cid", "cardno", "card_brand", "card_type")


def max_key(df: DataFrame, key: str) -> int:
    """Largest value of a key column (0 for an empty table)."""
    v = df.agg(F.max(key)).first()[0]
    return int(v) if v is not None else 0


def new_cards(registry: DataFrame, flat: DataFrame, **numbering) -> DataFrame:
    """Card numbers of the records that the registry lacks, with new cids.

    Brand and type come from the card's latest record (greatest time, ties
    by transaction order); cids follow the registry's largest, in card
    number order.
    """
    latest = (
        flat.where(F.col("cardno").isNotNull())
        .groupBy("cardno")
        .agg(F.max(latest_order()).alias("__l"))
        .select("cardno", F.col("__l.card_brand").alias("card_brand"), F.col("__l.card_type").alias("card_type"))
    )
    known = registry.select(F.col("cardno").alias("__known")).where(F.col("__known").isNotNull()).distinct()
    fresh = latest.join(known, F.col("cardno") == F.col("__known"), "left_anti")
    start = max_key(registry, "cid") + 1
    return number_rows(fresh, ["cardno"], "cid", collapse_duplicates=False, start=start, **numbering).select(
        *REGISTRY_COLUMNS
    )


def merge_cards(registry: DataFrame, flat: DataFrame, **numbering) -> DataFrame:
    """The registry with every existing row unchanged plus the new cards (``is_new``)."""
    old = registry.select(*REGISTRY_COLUMNS, F.lit(False).alias("is_new"))
    return old.unionByName(new_cards(registry, flat, **numbering).withColumn("is_new", F.lit(True)))


def append_new_cards(spark: SparkSession, registry_path: str, flat: DataFrame, **numbering) -> DataFrame:
    """Add the new cards of ``flat`` to the stored registry (append only).

    Rerunning with no new cards writes nothing. Returns the added rows as
    they were computed.
    """
    registry = spark.read.parquet(registry_path)
    added = new_cards(registry, flat, **numbering)
    added.write.mode("append").parquet(registry_path)
    return added


def latest_customers(batch: DataFrame, feed_records: DataFrame | None = None) -> DataFrame:
    """One row per non-NULL customer key with the attributes of its latest record.

    Latest: greatest time (NULL earliest); on equal times a feed record
    beats a batch record, feed records by later received_at, file_name and
    line_no, batch records by transaction order. ``is_new`` marks keys that
    the batch records do not have.
    """
    b = batch.select(
        *FLAT_COLUMNS, F.lit(0).alias("__src"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
    )
    rows = b
    if feed_records is not None:
        f = feed_records.select(*FLAT_COLUMNS, F.lit(1).alias("__src"), "received_at", "file_name", "line_no")
        rows = b.unionByName(f)
    order = latest_order([
        F.col("__src").alias("__src"), F.col("received_at").alias("received_at"),
        F.col("file_name").alias("file_name"), F.col("line_no").alias("line_no"),
    ])
    per = rows.where(F.col("pid").isNotNull()).groupBy("pid").agg(
        F.max(order).alias("__l"),
        F.max(F.col("__src") == 0).alias("__in_batch"),
    )
    return per.select(
        "pid", F.col("__l.pname").alias("pname"), F.col("__l.age").alias("age"),
        F.col("__l.gender").alias("gender"), (~F.col("__in_batch")).alias("is_new"),
    )


VERSION = "version"


def write_versioned(df: DataFrame, path: str) -> None:
    """Store a keyed table as the first version of a table that merges add to."""
    df.write.parquet(f"{path}/{VERSION}=0")


def read_versioned(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The latest row of each key, with the version that added the key (``since``)."""
    stored = spark.read.parquet(path)
    latest = F.max_by(F.struct(*[c for c in stored.columns if c not in (key, VERSION)]), VERSION)
    return stored.groupBy(key).agg(latest.alias("__l"), F.min(VERSION).alias("since")).select(key, "__l.*", "since")


def merge_versioned(spark: SparkSession, path: str, updates: DataFrame, key: str) -> int:
    """Upsert rows by key: only rows that differ from the stored ones are written, as a new version.

    Stored files are never rewritten. ``updates`` has one row per non-NULL
    key. Returns the new version's number.
    """
    stored = read_versioned(spark, path, key).drop("since")
    same = [F.col(f"u.{c}").eqNullSafe(F.col(f"s.{c}")) if c != key else F.col(f"u.{c}") == F.col(f"s.{c}") for c in stored.columns]
    changed = updates.select(*stored.columns).alias("u").join(stored.alias("s"), same, "left_anti")
    version = int(spark.read.parquet(path).agg(F.max(VERSION)).first()[0] or 0) + 1
    changed.write.parquet(f"{path}/{VERSION}={version}")
    return version
