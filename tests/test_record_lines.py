"""Flat records in a text file that many tasks read at once come back unchanged."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from starmart.plans.exports import flat_records_text_store
from starmart.plans.jobs import read_input
from starmart.schema import FEED_HEADER, FLAT_SCHEMA
from starmart.session import fresh_dir
from starmart.sources.record_lines import write_records
from starmart.sources.tables import read_transactions
from table_checks import data_root

TEXTS = [None, "", " both ends \t", "a\nb\r\nc\rd", "|", '"quoted"', "\\", "\\N", "\\n", "\\x5C", "\\\\x7C|", " \x85\x00\x0b\x0c", "日本語 🂡", "﻿x", "#", "pid"]


def content(df):
    return sorted(map(repr, df.collect()))


def only_file(path: str) -> Path:
    (part,) = Path(path.removeprefix("file:")).glob("part-*")
    return part


def test_any_text_reads_back_unchanged(spark):
    rows = [(i, t, None, t, t, t, t, datetime(2020, 1, 1, 0, 0, 0, i), a, None, t, -i, t)
            for i, (t, a) in enumerate(zip(TEXTS, [0.1 + 0.2, -0.0, 1e300, 5e-324, float("nan"), float("-inf"), None] * 3))]
    rows += [(None,) * 13, rows[3]]
    df, path = spark.createDataFrame(rows, FLAT_SCHEMA).repartition(5), fresh_dir(spark, "test-lines")
    for _ in range(2):
        write_records(df, path)
    assert content(read_input(spark, path, "lines")) == content(df)
    lines = only_file(path).read_bytes().split(b"\n")
    assert lines[0].decode() == FEED_HEADER and len(lines) == len(rows) + 2 and lines[-1] == b""


def test_one_file_is_read_by_many_tasks(spark):
    path = fresh_dir(spark, "test-lines")
    flat = read_transactions(spark, str(data_root() / "sf0.01"))
    write_records(flat, path)
    only_file(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        back = read_input(spark, path, "lines")
        assert back.rdd.getNumPartitions() > 10
        assert back.exceptAll(flat).isEmpty() and back.count() == flat.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_one_file_is_written_by_many_tasks(spark):
    path = fresh_dir(spark, "test-lines")
    flat = read_transactions(spark, str(data_root() / "sf0.001"))
    spark.sparkContext.setJobGroup(path, "one text file")
    try:
        write_records(flat, path, block_bytes=10_000)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(path) for s in tracker.getJobInfo(j).stageIds]
    size = only_file(path).stat().st_size
    assert max(s.numTasks for s in stages) == -(-size // 10_000) > 10
    assert content(read_input(spark, path, "lines")) == content(flat)
    assert not [p.name for p in only_file(path).parent.parent.glob(f".{Path(path).name}*")]


def test_storage_that_is_not_mounted(spark):
    path = fresh_dir(spark, "test-lines")
    folder = Path(path.removeprefix("file:"))
    spark._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.text.link./out", folder.parent.as_uri())
    flat = read_transactions(spark, str(data_root() / "sf0.001"))
    folder.parent.mkdir(parents=True, exist_ok=True)
    write_records(flat, f"viewfs://text/out/{folder.name}")
    assert only_file(path).read_text().startswith(f"{FEED_HEADER}\n")
    assert content(read_input(spark, path, "lines")) == content(flat)


@pytest.mark.parametrize("folder", ["odd"])
def test_query(spark, folder):
    data_dir = str(data_root() / folder)
    assert content(flat_records_text_store(spark, data_dir)) == content(read_transactions(spark, data_dir))


def test_no_records(spark):
    path = fresh_dir(spark, "test-lines")
    write_records(spark.createDataFrame([], FLAT_SCHEMA), path)
    assert only_file(path).read_text() == FEED_HEADER + "\n"
    assert read_input(spark, path, "lines").isEmpty()
