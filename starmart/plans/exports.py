"""Queries that write tables and report what was written: ``(spark, data_dir) -> DataFrame``.

Each call writes under a fresh folder of the shared checkpoint folder
(``spark.checkpoint.dir``) and returns what it reads back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import star as st
from starmart.operators.summary import StarView
from starmart.operators.upsert import append_new_cards, latest_customers, max_key, merge_versioned, read_versioned, write_versioned
from starmart.plans import jobs
from starmart.plans import reports as rep
from starmart.schema import REPORT_DDL, STAR_DDL
from starmart.plans.running_reports import refresh_reports
from starmart.session import fresh_dir, stored_once
from starmart.sources import store
from starmart.sources.delimited import read_delimited, write_delimited
from starmart.sources.feed import redelivery_dedup
from starmart.sources.record_lines import read_records, write_records
from starmart.sources.tables import TRANSACTIONS, read_feed, read_registry, read_table, read_transactions, table_path


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """TotalByCity written twice as one sorted file (the second replaces the first), read back."""
    folder = fresh_dir(spark, "csv-export")
    report = rep.total_by_city(StarView.from_flat(read_transactions(spark, data_dir)))
    order = rep.report_file_order("TotalByCity")
    write_delimited(report, folder, "TotalByCity", single_file=True, order=order)
    path = write_delimited(report, folder, "TotalByCity", single_file=True, order=order)
    return read_delimited(spark, path, REPORT_DDL["TotalByCity"])


def csv_roundtrip_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact written as pipe-delimited text by many tasks and read back."""
    folder = fresh_dir(spark, "fact-text")
    fact = st.build_star(read_transactions(spark, data_dir)).fact
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = write_delimited(fact, folder, "Fact", partitions=parts)
    return read_delimited(spark, path, STAR_DDL["Fact"])


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six star tables written as pipe-delimited text by name; rows read back."""
    star = st.build_star(read_transactions(spark, data_dir))
    return jobs.export_warehouse(spark, star, fresh_dir(spark, "warehouse-export"))


def parquet_star_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star stored as Parquet with the fact partitioned by year; one row per partition."""
    folder = fresh_dir(spark, "star-store")
    store.save_star(st.build_star(read_transactions(spark, data_dir)), folder, "parquet")
    return store.fact_partitions(spark, folder)


def star_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star built and stored as Parquet; rows each table holds when read back."""
    return jobs.build_and_store(spark, read_transactions(spark, data_dir), fresh_dir(spark, "star"), "parquet")


def star_schema_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A star with one row per dimension key, stored with its seven reports; each fact row with what its keys resolve to."""
    folder = fresh_dir(spark, "latest-star")
    jobs.build_and_store(spark, read_transactions(spark, data_dir), f"{folder}/schema", "parquet", "latest")
    star = store.load_star(spark, f"{folder}/schema")
    jobs.export_reports(spark, rep.star_view(star), f"{folder}/reports")
    return st.join_back(star)


def report_suite_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven reports from a stored star, one pipe-delimited file each."""
    folder = fresh_dir(spark, "report-suite")
    jobs.build_and_store(spark, read_transactions(spark, data_dir), f"{folder}/schema", "parquet")
    stored = store.load_star(spark, f"{folder}/schema", "parquet")
    _, counts = jobs.export_reports(spark, rep.star_view(stored), f"{folder}/reports")
    return counts


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-refresh job over the records; rows of every written table."""
    return jobs.full_refresh(spark, table_path(data_dir, TRANSACTIONS), fresh_dir(spark, "refresh"))


def card_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The card registry copied to the working store, merged with the records' new cards, read back."""
    path = f"{fresh_dir(spark, 'card-registry')}/registry"
    original = read_registry(spark, data_dir)
    original.write.mode("overwrite").parquet(path)
    first_new = max_key(spark.read.parquet(path), "cid") + 1
    append_new_cards(spark, path, read_transactions(spark, data_dir))
    merged = spark.read.parquet(path)
    return merged.select("cid", "cardno", "card_brand", "card_type", (F.col("cid") >= F.lit(first_new)).alias("is_new"))


def customer_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-attribute customer dimension of the records, merged with the delivered files' customers.

    Only customers that were delivered are looked up again in the records, and only changed rows are written.
    """
    path = f"{fresh_dir(spark, 'customers')}/DimCustomers"
    batch, delivered = read_transactions(spark, data_dir), redelivery_dedup(read_feed(spark, data_dir))
    write_versioned(latest_customers(batch).drop("is_new"), path)
    theirs = batch.join(delivered.select("pid").distinct(), "pid", "left_semi")
    merge_versioned(spark, path, latest_customers(theirs, delivered).drop("is_new"), "pid")
    return read_versioned(spark, path, "pid").select("pid", "pname", "age", "gender", (F.col("since") > 0).alias("is_new"))


def incremental_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star of the batch records, then the delivered files' records added to it."""
    folder = fresh_dir(spark, "incremental")
    jobs.build_and_store(spark, read_transactions(spark, data_dir), folder, "parquet")
    return jobs.incremental_load(spark, folder, redelivery_dedup(read_feed(spark, data_dir)))


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A day's run on the star of the batch records: sound delivered files loaded, the others held back, reports renewed."""
    folder = fresh_dir(spark, "daily")
    jobs.build_and_store(spark, read_transactions(spark, data_dir), f"{folder}/schema")
    return jobs.daily_run(spark, folder, read_feed(spark, data_dir), read_table(spark, data_dir, "feed_manifest"))


def flat_records_text_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records written to one text file with a record on each line, and read back by many tasks."""
    path = fresh_dir(spark, "record-lines")
    write_records(read_transactions(spark, data_dir), path)
    return read_records(spark, path)


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven reports after the batch records and two loads of delivered files, each load read once.

    The second load holds the files that arrived in the later half of the time.
    """
    folder = fresh_dir(spark, "running-reports")
    refresh_reports(spark, folder, read_transactions(spark, data_dir))
    delivered = stored_once(redelivery_dedup(read_feed(spark, data_dir)), "delivered")
    first, last = delivered.agg(F.min("received_at"), F.max("received_at")).first()
    paths = {}
    for later in (False, True):
        half = delivered.where((F.col("received_at") > F.lit(first + (last - first) / 2)) == later) if first else delivered
        paths = refresh_reports(spark, folder, half)
    return rep.stacked({name: read_delimited(spark, path, REPORT_DDL[name]) for name, path in paths.items()})
