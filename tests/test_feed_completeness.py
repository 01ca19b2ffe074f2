"""Delivered files against the sender's manifest. All files and lines are made up for the test."""

from __future__ import annotations

from datetime import datetime
from zlib import crc32

from starmart.operators.quality import feed_completeness


def test_status_of_every_kind_of_file(spark):
    at, later = datetime(2022, 1, 2), datetime(2022, 1, 3)
    text = ["head", "é|1\r", ""]
    total = sum(crc32(t.encode()) for t in text)
    copy = lambda name, when, lines: [(name, i + 1, t, when) for i, t in enumerate(lines)]
    lines = (
        copy("ok", at, text) * 2 + copy("short", at, text[:2]) + copy("short", later, text) + copy("long", at, text + ["x"])
        + copy("changed", at, ["head", "é|2\r", ""]) + copy("new", at, text) + copy("unsure", at, text[:1])
    )
    manifest = [(n, 3, total) for n in ("ok", "short", "long", "changed", "lost")] + [("unsure", None, None)]
    got = feed_completeness(
        spark.createDataFrame(lines, "file_name string, line_no int, line string, received_at timestamp_ntz"),
        spark.createDataFrame(manifest, "file_name string, expected_lines long, crc_sum long"),
    )
    assert {tuple(r) for r in got.collect()} == {
        ("ok", at, 3, 3, "ok"), ("short", at, 3, 2, "truncated"), ("short", later, 3, 3, "ok"), ("long", at, 3, 4, "surplus"),
        ("changed", at, 3, 3, "altered"), ("new", at, None, 3, "unlisted"), ("unsure", at, None, 1, "ok"), ("lost", None, 3, 0, "missing"),
    }
