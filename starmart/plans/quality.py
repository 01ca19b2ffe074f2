"""Data-quality queries over a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import quality as q
from starmart.sources.tables import read_codes, read_registry, read_table, read_transactions


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of each flat column."""
    return q.null_profile(read_transactions(spark, data_dir))


def duplicate_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole records that occur more than once, with their copy count."""
    return q.duplicate_rows(read_transactions(spark, data_dir))


def text_variant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant cities spelt in ways that differ only in case or surrounding space."""
    return q.text_variants(read_transactions(spark, data_dir), "merchant_city")


def trans_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction-type codes and labels that disagree with the code list."""
    return q.code_conformance(read_transactions(spark, data_dir), read_codes(spark, data_dir))


def cards_with_several_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers used by two or more customer keys."""
    return q.shared_cards(read_transactions(spark, data_dir))


def card_registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers of the records reconciled with the card registry."""
    return q.registry_coverage(read_transactions(spark, data_dir), read_registry(spark, data_dir))


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dimension of the stored star: fact rows whose key it lacks, and how many keys those are."""
    table = lambda name: read_table(spark, data_dir, name)
    return q.orphan_keys(table("stored_fact"), {
        "DimCustomers": ("pid", table("stored_customers")),
        "DimTransTypes": ("ttc", table("trans_type_codes")),
        "DimCards": ("cid", table("card_registry")),
        "DimMerchants": ("mcc", table("stored_merchants")),
        "DimDate": ("date_key", table("stored_dates")),
    })


def feed_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files that are truncated, altered or unannounced, and announced ones that never came."""
    return q.feed_completeness(read_table(spark, data_dir, "transaction_feed"), read_table(spark, data_dir, "feed_manifest"))
