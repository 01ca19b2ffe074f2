"""Queries over the star that earlier loads left: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.model import CUSTOMERS, MERCHANTS, TRANS_TYPES
from starmart.operators.history import as_of_join, dated_versions, hot_in
from starmart.operators.restatement import monthly_restatements
from starmart.operators.skew import salted_join
from starmart.plans.jobs import run_together
from starmart.plans.purge import purge_before
from starmart.session import fresh_dir
from starmart.sources import fact_store
from starmart.sources.tables import read_registry, read_table, read_transactions

#: Dimensions whose rows are kept with the time from which they hold: name, key and attributes.
DATED_DIMENSIONS = (
    *((d.table, d.key, d.attributes) for d in (CUSTOMERS, TRANS_TYPES, MERCHANTS)),
    ("DimCards", "cardno", ("card_brand", "card_type")),
)
RESOLVED_COLUMNS = ("tid", "pid", "pname", "age", "gender", "cid", "cardno", "card_brand", "card_type", "tdate", "amount",
                    "ttc", "trans_type", "mcc", "merchant_city")


def store_dated_dimensions(flat: DataFrame, folder: str) -> None:
    """Write the dimensions of flat records, each row with the time from which it holds."""
    n_rows = flat.count()

    def write(name: str, key: str, attributes: tuple[str, ...]) -> None:
        dated_versions(flat, key, attributes, hot_in(flat, key, n_rows)).write.parquet(f"{folder}/{name}")

    run_together({dim[0]: partial(write, *dim) for dim in DATED_DIMENSIONS})


def resolve_as_of(spark: SparkSession, fact: DataFrame, registry: DataFrame, folder: str) -> DataFrame:
    """Each fact row once, with the attributes that its keys had at its time in the dated dimensions under ``folder``.

    The result carries all attributes, so reports run on it as ``StarView(resolved)``.
    """
    n_rows = fact.count()
    cards = registry.select("cid", "cardno")
    rows = salted_join(fact, cards, ["cid"], "left", "tid", hot_in(fact, "cid", n_rows)).drop("__r_cid")
    for name, key, _ in DATED_DIMENSIONS:
        rows = as_of_join(rows, spark.read.parquet(f"{folder}/{name}"), key, "tid", hot_in(rows, key, n_rows))
    return rows.select(*RESOLVED_COLUMNS)


def star_as_of_transaction_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions with the attributes of their customer, merchant, card and type at the time."""
    folder = fresh_dir(spark, "dated-dimensions")
    store_dated_dimensions(read_transactions(spark, data_dir), folder)
    return resolve_as_of(spark, read_table(spark, data_dir, "stored_fact"), read_registry(spark, data_dir), folder)


def incremental_load_by_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact after its records were delivered again, corrected or for the first time."""
    folder = fresh_dir(spark, "fact-store")
    fact_store.create(read_table(spark, data_dir, "stored_fact"), read_registry(spark, data_dir), folder)
    fact_store.load_deliveries(spark, folder, read_table(spark, data_dir, "record_deliveries"))
    return fact_store.read_fact(spark, folder)


def fact_retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and kept when transactions past their retention period are deleted from the stored star."""
    dimensions = {"DimCustomers": (read_table(spark, data_dir, "stored_customers"), "pid"), "DimCards": (read_registry(spark, data_dir), "cid")}
    return purge_before(spark, read_table(spark, data_dir, "stored_fact"), dimensions, fresh_dir(spark, "purged-star"))


def report_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each delivery changed the monthly figures of the stored fact."""
    return monthly_restatements(read_table(spark, data_dir, "stored_fact"), read_table(spark, data_dir, "record_deliveries"))
