"""Readers for the warehouse's input tables.

Each input is one Parquet table under a data folder: ``card_transactions``
(flat records), ``transaction_feed`` (raw lines of delivered files),
``card_registry`` (cards numbered by an earlier load) and
``trans_type_codes`` (the transaction-type code list). Reads are lazy, so
column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import FLAT_COLUMNS

TRANSACTIONS = "card_transactions"
FEED = "transaction_feed"
REGISTRY = "card_registry"
CODES = "trans_type_codes"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat card records, 13 columns in file order."""
    return read_table(spark, data_dir, TRANSACTIONS).select(*FLAT_COLUMNS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED).select("file_name", "line_no", "line", "received_at")


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY).select("cid", "cardno", "card_brand", "card_type")


def read_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CODES).select("ttc", "trans_type", "card_present")
