"""Salted joins: a key holding a large share of the rows is spread over many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators.skew import frequent_keys, salted_join
from starmart.operators.star import build_fact, build_star, hot_keys, join_back, number_records


def test_hot_key_is_found_and_spread(spark):
    # Made-up records: customer 1 holds 40 % of them; 600 other customers share the rest.
    rows = [(i, 1 if i < 4000 else 2 + i % 600) for i in range(10000)]
    big = spark.createDataFrame(rows, "tid long, pid int").repartition(4)
    small = spark.createDataFrame([(p, f"name{p}") for p in range(1, 602)], "pid int, pname string")
    hot = frequent_keys(big, ["pid"], task_rows=500)
    assert set(hot) == {(1,)}
    assert 12 <= hot[(1,)] <= 20
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions",
                                            "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = salted_join(big, small, ["pid"], "left", "tid", hot)
        assert joined.count() == 10000
        assert joined.where(F.col("pname") != F.concat(F.lit("name"), F.col("pid").cast("string"))).count() == 0
        per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert max(per_task) < 2000
        plain = big.join(small, "pid", "left")
        per_task_plain = [r["count"] for r in plain.groupBy(F.spark_partition_id()).count().collect()]
        assert max(per_task_plain) >= 4000
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_null_keys_are_spread_and_never_match(spark):
    rows = [(i, None) for i in range(3000)] + [(3000 + i, i % 50) for i in range(1000)]
    big = spark.createDataFrame(rows, "tid long, pid int")
    small = spark.createDataFrame([(p, f"n{p}") for p in range(50)], "pid int, pname string")
    out = salted_join(big, small, ["pid"], "left", "tid", {})
    assert out.count() == 4000
    assert out.where(F.col("pid").isNull() & F.col("pname").isNotNull()).count() == 0


def test_many_hot_keys_are_tagged_by_a_broadcast_join(spark):
    # Made-up records: 40 customers share 80 % of them, the rest are spread thin.
    rows = [(i, i % 40 if i < 8000 else 1000 + i) for i in range(10000)]
    big = spark.createDataFrame(rows, "tid long, pid int")
    small = spark.createDataFrame([(p, f"name{p}") for p in list(range(40)) + list(range(9000, 11000))],
                                  "pid int, pname string")
    hot = frequent_keys(big, ["pid"], task_rows=100)
    assert sorted(hot) == [(p,) for p in range(40)]
    assert set(hot.values()) == {4}
    out = salted_join(big, small, ["pid"], "left", "tid", hot)
    assert out.count() == 10000
    assert out.where(F.col("pid") < 40).where(F.col("pname").isNull()).count() == 0


def test_small_inputs_take_no_sample(spark):
    df = spark.createDataFrame([(1,)] * 100, "pid int")
    assert frequent_keys(df, ["pid"]) == {}


def test_hot_keys_of_the_star_do_not_change_the_joined_rows(spark):
    # Made-up records: one card, customer and merchant hold two thirds of them; some keys are NULL.
    rows = [
        (1 if i % 3 else i, "p", 30, "F", None if i % 50 == 0 else ("c1" if i % 3 else f"c{i}"), "b", "t", float(i), i % 2, "u", 7, "x")
        for i in range(1, 900)
    ]
    flat = spark.createDataFrame(rows, "pid int, pname string, age int, gender string, cardno string, card_brand string, "
                                 "card_type string, amount double, ttc int, trans_type string, mcc int, merchant_city string")
    flat = flat.withColumn("tdate", F.lit("2019-01-01 00:00:00").cast("timestamp_ntz"))
    plain = build_star(flat)
    salted = build_star(flat)
    salted.hot = hot_keys(flat, task_rows=100)
    assert all(salted.hot.values())
    salted.fact = build_fact(number_records(flat), salted.cards, hot_triples=salted.hot["triple"])
    assert sorted(map(repr, join_back(salted).collect())) == sorted(map(repr, join_back(plain).collect()))
