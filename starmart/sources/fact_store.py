"""A fact and its card registry that loads correct in place.

Every load writes the rows that it adds or changes as a version of its own; stored
files are never rewritten. Readers take the latest version of each row. A load becomes visible
when its name is added to the list of finished loads, which happens last, so one that stops
part-way is never seen and can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.record_merge import FACT_COLUMNS, cards_to_add, fact_changes, latest_deliveries
from starmart.operators.upsert import REGISTRY_COLUMNS
from starmart.session import stored_once
from starmart.sources.store import BASE_LOAD, LOAD_ID, committed_loads, finish_load

FACT, CARDS, VERSION = "Fact", "CardRegistry", "version"


def _write(df: DataFrame, folder: str, name: str, version: int, load_id: str) -> None:
    df.withColumn(LOAD_ID, F.lit(load_id)).write.mode("append").parquet(f"{folder}/{name}/{VERSION}={version}")


def _visible(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}").where(F.col(LOAD_ID).isin(committed_loads(spark, folder))).drop(LOAD_ID)


def create(fact: DataFrame, registry: DataFrame, folder: str) -> None:
    """Store a fact and its card registry in an unused folder, for loads to build on."""
    _write(fact.select(*FACT_COLUMNS, F.lit(None).cast("long").alias("delivery_no")), folder, FACT, 0, BASE_LOAD)
    _write(registry.select(*REGISTRY_COLUMNS), folder, CARDS, 0, BASE_LOAD)


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    return _visible(spark, folder, CARDS).select(*REGISTRY_COLUMNS)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every row. Only rows that loads wrote are grouped; the first version is read as it is, less those."""
    rows = _visible(spark, folder, FACT)
    values = [c for c in rows.columns if c not in ("tid", VERSION)]
    written = rows.where(F.col(VERSION) > 0).groupBy("tid").agg(F.max_by(F.struct(*values), VERSION).alias("__r")).select("tid", "__r.*")
    first = rows.where(F.col(VERSION) == 0).drop(VERSION)
    return first.join(written.select("tid"), "tid", "left_anti").unionByName(written)


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after all finished loads."""
    return _current(spark, folder).select(*FACT_COLUMNS)


def load_deliveries(spark: SparkSession, folder: str, deliveries: DataFrame) -> int:
    """Merge delivered records into the stored fact and their new cards into its registry; returns the number of rows written.

    Loading the same deliveries again writes nothing, and an older delivery
    never replaces a newer one.
    """
    latest = stored_once(latest_deliveries(deliveries), "deliveries")
    fact, registry = _current(spark, folder), read_registry(spark, folder)
    version, attempt = len(committed_loads(spark, folder)), f"load-{uuid.uuid4().hex}"
    cards = stored_once(cards_to_add(registry, fact, latest), "new-cards")
    rows = stored_once(fact_changes(fact, registry.unionByName(cards), latest), "fact-changes")
    n_rows = rows.count()
    if n_rows or not cards.isEmpty():
        _write(cards, folder, CARDS, version, attempt)
        _write(rows, folder, FACT, version, attempt)
        finish_load(spark, folder, attempt)
    return n_rows
