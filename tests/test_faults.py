"""Large amounts, rebuilt stars, stray quotes and text that must read back unchanged. All values are made up for the tests."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.functions import fields, money
from starmart.operators.dimensions import DimensionConflictError
from starmart.plans import jobs
from starmart.schema import FEED_RECORD_COLUMNS, FLAT_SCHEMA
from starmart.sources import feed, store
from starmart.sources.delimited import read_delimited, write_delimited


def _record(pid=1, name="Ann", card="0001", mcc=5, city="Ulm", day=1):
    return (pid, name, 30, "F", card, "Brand", "Credit", datetime(2020, 1, day), 5.0, 1, "Chip", mcc, city)


def test_large_amounts_count_and_unfit_ones_stop_the_query(spark):
    amounts = spark.createDataFrame([(2e14,), (5.0,), (None,)], "amount double")
    assert amounts.select(money.as_double(money.exact_sum("amount"))).first()[0] == 2e14 + 5
    with pytest.raises(Exception, match="cannot be summed"):
        amounts.unionAll(spark.createDataFrame([(float("nan"),)], "amount double")).select(money.exact_sum("amount")).collect()


def test_loads_can_be_repeated_after_a_rebuild(spark, scratch_dir):
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    flat = spark.createDataFrame([_record(), _record(2, "Bo", "0002")], FLAT_SCHEMA)
    extra = spark.createDataFrame([_record(3, "Cy", "0003", day=2)], FLAT_SCHEMA).select(
        F.lit("incoming/2022-01-01/a.psv").alias("file_name"), F.lit(2).alias("line_no"), F.lit(datetime(2022, 1, 2)).alias("received_at"), "*"
    ).select(*FEED_RECORD_COLUMNS)
    rows = lambda: store.read_table(spark, folder, "Fact").count()
    seen = []
    for step in (lambda: jobs.build_and_store(spark, flat, folder), lambda: jobs.incremental_load(spark, folder, extra)) * 2:
        step()
        seen.append(rows())
    assert seen == [2, 3, 2, 3]


def test_a_refused_build_leaves_the_star_as_it_was(spark, scratch_dir):
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    jobs.build_and_store(spark, spark.createDataFrame([_record()], FLAT_SCHEMA), folder)
    clash = spark.createDataFrame([_record(7, "Di"), _record(7, "Ed", day=2)], FLAT_SCHEMA)
    with pytest.raises(DimensionConflictError):
        jobs.build_and_store(spark, clash, folder, on_conflict="error")
    assert [r.pid for r in store.read_table(spark, folder, "DimCustomers").collect()] == [1]
    jobs.build_and_store(spark, clash, folder, on_conflict="latest")
    assert [(r.pid, r.pname) for r in store.read_table(spark, folder, "DimCustomers").collect()] == [(7, "Ed")]


def test_fields_are_split_from_the_left(spark):
    lines = ['a|b', 'a||', '"x|y"|z', 'p"q|r', '|"a"b|', 'say "a|b" c|d']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(fields.split_fields(F.col("line")))
    assert [r[0] for r in rows.collect()] == [["a", "b"], ["a", "", ""], ['"x|y"', "z"], ['p"q|r'], ["", '"a"b', ""], ['say "a|b" c', "d"]]
    bad = spark.createDataFrame([("7\r",), ("5\n",)], "t string").select(fields.parse_int(F.col("t")), fields.parse_amount(F.col("t")))
    assert [tuple(r) for r in bad.collect()] == [(None, None)] * 2


def test_text_reads_back_unchanged(spark, scratch_dir):
    values = ["", None, " x ", 'a "quoted" | bar', "two\nlines", "back\\", '\\"', '""', "\r\n", "é|"]
    table = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)], "i int, a string, b string")
    path = write_delimited(table, f"{scratch_dir}/{uuid.uuid4().hex}", "T")
    back = read_delimited(spark, path, "i int, a string, b string").orderBy("i").collect()
    assert [r.a for r in back] == values == [r.b for r in back]


def test_good_and_bad_lines_are_both_written(spark, scratch_dir):
    folder = f"{scratch_dir}/{uuid.uuid4().hex}"
    good = "1|Ann|30|F|0001|B|Credit|2020-01-01 00:00:00|5.5|1|Chip|5|Ulm"
    lines = spark.createDataFrame(
        [("incoming/x/a.psv", i + 2, t, datetime(2022, 1, 2)) for i, t in enumerate([good, "1|2", good.replace("5.5", "5,5")])],
        "file_name string, line_no int, line string, received_at timestamp_ntz",
    )
    feed.write_good_bad(lines, folder)
    assert spark.read.parquet(f"{folder}/records").count() == 1
    assert {r.reason for r in spark.read.parquet(f"{folder}/quarantine").collect()} == {"field_count", "bad_value"}
    assert feed.late_arrivals(feed.ingest(lines)).count() == 1
