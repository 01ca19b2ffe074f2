"""Queries over the landing table of delivered files: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import fresh_dir
from starmart.sources import feed as fd
from starmart.sources.tables import read_feed


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record line of every file copy, typed; bad fields NULL."""
    return fd.ingest(read_feed(spark, data_dir))


def csv_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records and malformed lines written to a table each; returns the malformed ones with their reason."""
    folder = fresh_dir(spark, "feed-ingest")
    fd.write_good_bad(read_feed(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/quarantine")


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header status and data line count of every delivered file copy."""
    return fd.header_check(read_feed(spark, data_dir))


def feed_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each delivered file once: earliest copy, resent copies dropped."""
    return fd.redelivery_dedup(read_feed(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file day: records, records dated before that day, and the largest lag."""
    return fd.late_arrivals(fd.redelivery_dedup(read_feed(spark, data_dir)))
