"""Per-batch delta tables and their snapshots."""

from __future__ import annotations

from datetime import datetime

from starmart.schema import FEED_SCHEMA
from starmart.streaming.feed_stream import FileLedger
from starmart.streaming.state import maybe_snapshot, read_deltas, write_delta


def test_snapshots_give_the_same_rows_as_deltas(spark, tmp_path):
    path = str(tmp_path / "deltas")
    ddl = "k string, v long"
    for b in range(10):
        write_delta(spark.createDataFrame([(f"k{b}", b), (f"x{b}", b * 10)], ddl), path, b)
        maybe_snapshot(spark, path, ddl, b, every=4)
    # a replayed batch rewrites its delta and its snapshot with the same rows
    write_delta(spark.createDataFrame([("k7", 7), ("x7", 70)], ddl), path, 7)
    maybe_snapshot(spark, path, ddl, 7, every=4)
    for before in range(11):
        got = sorted(tuple(r) for r in read_deltas(spark, path, ddl, before=before).collect())
        want = sorted((f"k{b}", b, b) for b in range(before)) + sorted((f"x{b}", b * 10, b) for b in range(before))
        assert got == sorted(want), before
    assert read_deltas(spark, path, ddl).count() == 20


def test_copies_of_a_batch_are_sent_under_a_64_bit_key(spark, tmp_path):
    lines = spark.createDataFrame(
        [(f"f{i % 3}", i, "x", datetime(2022, 1, 1 + i // 6)) for i in range(12)], FEED_SCHEMA)
    write_delta(spark.createDataFrame([("f2", datetime(2021, 1, 1))], FileLedger.DDL), str(tmp_path / "ledger"), 0)
    kept = FileLedger(str(tmp_path / "ledger")).first_copies(lines, 1)
    assert sorted((r.file_name, r.line_no) for r in kept.collect()) == [("f0", 0), ("f0", 3), ("f1", 1), ("f1", 4)]
    assert "HashedRelationBroadcastMode(List(input[0, bigint" in kept._jdf.queryExecution().executedPlan().toString()
