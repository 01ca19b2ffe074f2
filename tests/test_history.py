"""Dated versions, as-of joins and refund matching against brute force, with and without hot keys."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from starmart.operators.history import as_of_join, dated_versions, hot_in, version_history
from starmart.operators.refunds import match_refunds
from starmart.schema import FLAT_SCHEMA

START = datetime(2020, 1, 1)


@pytest.fixture(scope="module")
def records(spark):
    """Made-up records: one card and merchant hold half of them; times tie, and keys, times and attributes can be missing."""
    rng = random.Random(4)
    rows = []
    for _ in range(1500):
        card = rng.choice(["1", "1", "1", "2", "3", "4", None])
        time = rng.choice([None] + [START + timedelta(hours=rng.randrange(900))] * 20) if card != "4" else None
        rows.append((rng.randrange(9), "n", 30, "F", card, rng.choice(["A", "A", "B", None]), "Credit", time, float(rng.randrange(-60, 90)), 1, "Chip",
                     rng.choice([7, 7, 7, 8, None]), "Ulm"))
    return spark.createDataFrame(rows + rows[:40], FLAT_SCHEMA).repartition(6)


def numbered(records):
    key = lambda r: [(v is not None, v) for v in (r.tdate, r.pid, r.cardno, r.amount, r.ttc, r.mcc, r.pname, r.age, r.gender, r.card_brand)]
    return list(enumerate(sorted(records.collect(), key=key), 1))


@pytest.mark.parametrize("task_rows", [10**6, 60])
def test_refunds_like_brute_force(spark, records, task_rows):
    rows = numbered(records)
    expected = []
    for tid, r in rows:
        if r.amount < 0:
            fits = [(p.tdate, i, p.amount) for i, p in rows if None not in (r.cardno, r.mcc, r.tdate, p.tdate)
                    and (p.cardno, p.mcc) == (r.cardno, r.mcc) and p.tdate <= r.tdate and p.amount >= -r.amount]
            time, i, amount = max(fits, default=(None, None, None))
            expected.append((tid, r.amount, i, amount, (r.tdate.date() - time.date()).days if time else None))
    table = spark.createDataFrame([(i, *r) for i, r in rows], "tid long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLAT_SCHEMA))
    got = match_refunds(table.repartition(5), len(rows), task_rows)
    assert sorted(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("task_rows", [10**6, 60])
def test_versions_like_brute_force(records, task_rows):
    last = {}
    for _, r in numbered(records):
        if r.cardno is not None:
            last[r.cardno, r.tdate] = r.card_brand
    expected = []
    for card in {c for c, _ in last}:
        times = sorted(t for c, t in last if c == card and t) or [None]
        starts = [t for n, t in enumerate(times) if n == 0 or last[card, t] != last[card, times[n - 1]]]
        expected += [(card, n, last[card, t], t, end) for n, (t, end) in enumerate(zip(starts, starts[1:] + [None]), 1)]
    hot = hot_in(records, "cardno", None, task_rows)
    assert bool(hot) == (task_rows == 60)
    got = version_history(dated_versions(records, "cardno", ["card_brand"], hot, undated=True), "cardno")
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert [r for r in expected if r[0] == "4"][0][3:] == (None, None)


@pytest.mark.parametrize("task_rows", [10**6, 60])
def test_as_of_join_like_brute_force(records, task_rows):
    early = START + timedelta(hours=300)
    versions = dated_versions(records.where((F.col("tdate") > F.lit(early)) | (F.col("mcc") == 8)), "mcc", ["card_brand", "pid"])
    held = [tuple(r) for r in versions.collect()]
    facts = records.select(F.monotonically_increasing_id().alias("tid"), "mcc", "tdate", "amount").checkpoint()
    got = as_of_join(facts, versions, "mcc", "tid", hot_in(facts, "mcc", None, task_rows))
    expected = []
    for r in facts.collect():
        fits = [(v[3], v[1], v[2]) for v in held if r.tdate is not None and v[0] == r.mcc and v[3] <= r.tdate]
        expected.append((*r, *(max(fits, key=lambda v: v[0])[1:] if fits else (None, None))))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_whole_records_are_compared_only_where_attributes_differ_at_one_time(spark):
    rows = [(1, "a", 5, 1), (1, "b", 4, 1), (1, "c", 3, 2), (1, "c", 9, 2), (2, None, 1, 1), (2, "d", 0, 1)]
    known = spark.createDataFrame(rows, "mcc int, merchant_city string, pid int, day int").withColumn("tdate", F.expr("make_timestamp_ntz(2022, 1, day, 0, 0, 0)"))
    flat = known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FLAT_SCHEMA])
    versions = dated_versions(flat, "mcc", ["merchant_city"])
    assert {(r.mcc, r.merchant_city, r.valid_from.day) for r in versions.collect()} == {(1, "a", 1), (1, "c", 2), (2, None, 1)}
    assert "LeftSemi" in versions._jdf.queryExecution().optimizedPlan().toString()
