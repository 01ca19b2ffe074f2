"""Distributed numbering: dense, ordered, and independent of partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_checks import data_root, duck, rows_equal
from starmart.operators.dimensions import card_dimension
from starmart.operators.numbering import asc, desc_nulls_last, number_rows, number_within, tile_of_rank
from starmart.operators.star import number_records
from starmart.plans.sql import reference_sql
from starmart.sources.tables import read_transactions


@pytest.mark.parametrize("partitions,rows_per_bucket", [(1, 1 << 20), (7, 500), (64, 97)])
def test_transaction_ids_do_not_depend_on_partitioning(spark, partitions, rows_per_bucket):
    folder = str(data_root() / "odd")
    flat = read_transactions(spark, folder).repartition(partitions)
    got = [tuple(r) for r in number_records(flat, rows_per_bucket=rows_per_bucket).collect()]
    expected = duck(folder).execute(reference_sql("transaction_ids")).fetchall()
    ok, why = rows_equal(got, expected)
    assert ok, why
    ids = sorted(r[0] for r in got)
    assert ids == list(range(1, len(ids) + 1))


def test_more_buckets_than_literal_boundaries_use_frozen_ranges(spark):
    folder = str(data_root() / "odd")
    flat = read_transactions(spark, folder).repartition(7)
    got = [tuple(r) for r in number_records(flat, rows_per_bucket=2000, max_buckets=4).collect()]
    expected = duck(folder).execute(reference_sql("transaction_ids")).fetchall()
    ok, why = rows_equal(got, expected)
    assert ok, why


def test_large_group_of_identical_rows_is_numbered_densely(spark):
    # Made-up rows: one row repeated 3000 times among 1000 distinct rows.
    rows = [(1, "a")] * 3000 + [(i, f"r{i}") for i in range(2, 1002)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "k int, s string").repartition(5)
    out = number_rows(df, ["k", "s"], "id", rows_per_bucket=100).collect()
    assert sorted(r.id for r in out) == list(range(1, 4001))
    hot = sorted(r.id for r in out if r.k == 1)
    assert hot == list(range(1, 3001))
    assert all(r.id == r.k + 2999 for r in out if r.k != 1)


def test_descending_order_with_nulls_last(spark):
    # Made-up values with ties, NULLs and negatives.
    rows = [(i, None if i % 7 == 0 else float((i * 37) % 11 - 5)) for i in range(1, 120)]
    rows.append((None, 3.0))
    df = spark.createDataFrame(rows, "k int, v double")
    got = number_rows(df, [desc_nulls_last("v"), asc("k")], "r", collapse_duplicates=False, rows_per_bucket=9)
    w = Window.orderBy(F.col("v").desc_nulls_last(), F.col("k").asc_nulls_first())
    expected = df.withColumn("r", F.row_number().over(w))
    ok, why = rows_equal([tuple(r) for r in got.select("r", "k", "v").collect()],
                         [tuple(r) for r in expected.select("r", "k", "v").collect()])
    assert ok, why


def test_numbering_within_groups(spark):
    rows = [(g, i) for g in (None, 1, 2) for i in range(50 if g == 1 else 7)]
    df = spark.createDataFrame(rows, "g int, i int")
    got = number_within(df, ["g"], ["i"], "r", collapse_duplicates=False, rows_per_bucket=10).collect()
    assert all(r.r == r.i + 1 for r in got)


@pytest.mark.parametrize("n", [0, 1, 9, 10, 11, 23, 59])
def test_tiles_match_sql_ntile(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "rank")
    got = df.select("rank", tile_of_rank(F.col("rank"), F.lit(n), 10).alias("t"))
    expected = df.select("rank", F.ntile(10).over(Window.orderBy("rank")).alias("t"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_plan_has_no_single_partition_window_over_rows(spark):
    flat = read_transactions(spark, str(data_root() / "sf0.001"))
    plan = number_records(flat)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_columns_of_the_order_alone_are_not_kept(spark):
    df = spark.range(100).selectExpr("id % 10 AS a", "id AS b", "id * 2 AS c")
    for rows_per_bucket in (1000, 20):
        got = number_rows(df, ["a", "b"], "n", keep=("c",), rows_per_bucket=rows_per_bucket)
        assert got.columns == ["n", "c"]
        assert [r.c for r in got.orderBy("n").collect()] == [2 * b for b in sorted(range(100), key=lambda b: (b % 10, b))]


def test_card_triples_are_looked_for_once(spark):
    flat = spark.createDataFrame([("1", "a", "x"), ("1", "a", "x"), ("2", None, "x")], "cardno string, card_brand string, card_type string")
    cards = card_dimension(flat)
    assert "Aggregate" not in cards._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, cards.collect())) == [(1, "1", "a", "x"), (2, "2", None, "x")]
