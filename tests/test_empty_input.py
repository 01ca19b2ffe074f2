"""Every query runs on empty input tables and returns no rows (or only its fixed rows)."""

from __future__ import annotations

import inspect

import pytest

from starmart.plans import estimates, feed, quality, stored_star, warehouse
from starmart.schema import FEED_SCHEMA, FLAT_SCHEMA

# Queries whose output has rows even without input.
FIXED_ROWS = {"dimension_counts": 5, "null_profile": 13, "fact_orphan_keys": 5, "report_control_totals": 7, "fact_retention_purge": 3}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], FLAT_SCHEMA).write.parquet(f"{folder}/card_transactions.parquet")
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(f"{folder}/transaction_feed.parquet")
    spark.createDataFrame([], "cid bigint, cardno string, card_brand string, card_type string").write.parquet(
        f"{folder}/card_registry.parquet")
    for name, columns in (
        ("stored_fact", "tid bigint, record_id bigint, pid bigint, cid bigint, ttc bigint, mcc bigint, date_key bigint, tdate timestamp_ntz, amount double"),
        ("record_deliveries", "record_id bigint, delivery_no bigint, pid bigint, cardno string, card_brand string, card_type string, "
         "tdate timestamp_ntz, amount double, ttc bigint, mcc bigint"),
        ("feed_manifest", "file_name string, expected_lines bigint, crc_sum bigint"), ("stored_customers", "pid bigint"),
        ("stored_merchants", "mcc bigint"), ("stored_dates", "date_key bigint"),
    ):
        spark.createDataFrame([], columns).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(
        [(1, "Chip", True), (2, "Online", False)], "ttc int, trans_type string, card_present boolean"
    ).write.parquet(f"{folder}/trans_type_codes.parquet")
    return folder


QUERIES = [
    (m, name) for m in (warehouse, quality, feed, estimates, stored_star)
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and next(iter(inspect.signature(fn).parameters.values())).name == "spark" and "data_dir" in inspect.signature(fn).parameters
]


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_query_on_empty_tables(spark, empty_dir, module, name):
    rows = getattr(module, name)(spark, empty_dir).collect()
    if name in FIXED_ROWS:
        assert len(rows) == FIXED_ROWS[name]
        assert all(v == 0 for r in rows for v in r if isinstance(v, int))
    else:
        assert rows == []
