"""The latest record of each key, whose records are spread over tasks."""

from __future__ import annotations

from starmart.operators.dimensions import latest_by_key
from starmart.schema import FLAT_SCHEMA


def _flat(spark):
    return spark.range(500).selectExpr(
        "cast(if(id < 400, 1, id % 5) AS int) AS pid", "concat('n', id) AS pname", "timestamp_ntz'2022-01-01 00:00:00' + make_interval(0, 0, 0, id) AS tdate",
        "cast(if(id % 2 = 0, null, 7) AS int) AS mcc", "concat('c', id) AS merchant_city",
    ).selectExpr(*[f.name if f.name in ("pid", "pname", "tdate", "mcc", "merchant_city") else f"cast(null AS {f.dataType.simpleString()}) AS {f.name}" for f in FLAT_SCHEMA])


def test_records_are_dealt_out_before_they_are_sorted(spark):
    latest = latest_by_key(_flat(spark), "pid", ["pname"])
    assert "RepartitionByExpression" in latest._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in latest.collect()} == {(0, "n495"), (1, "n496"), (2, "n497"), (3, "n498"), (4, "n499")}


def test_a_merchant_with_half_of_the_records_gets_one_row(spark):
    latest = latest_by_key(_flat(spark), "mcc", ["merchant_city"])
    assert {tuple(r) for r in latest.collect()} == {(None, "c498"), (7, "c499")}


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_records_of_the_latest_time_are_dealt_out(spark):
    assert "LeftSemi" in _plan(latest_by_key(_flat(spark), "mcc", ["merchant_city"]))
