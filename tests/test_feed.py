"""Feed parsing against an independent line-by-line parser written in Python."""

from __future__ import annotations

import re
from datetime import datetime

import pandas as pd
import pytest

from table_checks import data_root, rows_equal
from starmart.plans import feed as fq
from starmart.schema import FEED_HEADER, FEED_SCHEMA, FLAT_COLUMNS
from starmart.sources import feed, store
from starmart.sources.feed import parse_lines

INTS = {"pid", "age", "ttc", "mcc"}


def split_outside_quotes(line: str) -> list[str]:
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "|" and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def parse_value(name: str, text: str | None):
    """Returns (value, bad)."""
    if text is None:
        return None, False
    if name in INTS:
        if re.fullmatch(r"-?[0-9]+", text) and -(2**31) <= int(text) < 2**31:
            return int(text), False
        return None, True
    if name == "amount":
        if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            return float(text), False
        return None, True
    if name == "tdate":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            try:
                return datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), False
            except ValueError:
                return None, True
        return None, True
    return text, False


def parse_line(line: str):
    """(13 typed values, reason) of one record line."""
    raw = split_outside_quotes(line)
    values, any_bad = [], False
    for i, name in enumerate(FLAT_COLUMNS):
        text = raw[i].replace('"', "") if i < len(raw) else None
        text = text if text else None
        v, bad = parse_value(name, text)
        values.append(v)
        any_bad = any_bad or bad
    reason = "field_count" if len(raw) != 13 else ("bad_value" if any_bad else None)
    return values, reason


def brute_force(folder: str):
    lines = pd.read_parquet(data_root() / folder / "transaction_feed.parquet")
    records, bad = [], []
    for r in lines.itertuples(index=False):
        clean = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no == 1 or clean == "":
            continue
        values, reason = parse_line(clean)
        records.append((r.file_name, r.line_no, r.received_at.to_pydatetime(), *values))
        if reason:
            bad.append((r.file_name, r.received_at.to_pydatetime(), r.line_no, clean, reason))
    return lines, records, bad


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return request.param


def test_csv_ingest_matches_line_parser(spark, folder):
    _, expected, _ = brute_force(folder)
    got = [tuple(r) for r in fq.csv_ingest(spark, str(data_root() / folder)).collect()]
    ok, why = rows_equal(got, expected)
    assert ok, why


def test_quarantine_matches_line_parser(spark, folder):
    _, _, expected = brute_force(folder)
    got = [tuple(r) for r in fq.csv_ingest_quarantine(spark, str(data_root() / folder)).collect()]
    ok, why = rows_equal(got, expected)
    assert ok, why
    assert {r[4] for r in got} <= {"field_count", "bad_value"}


def test_redelivery_keeps_first_copy_of_each_file(spark, folder):
    lines, records, _ = brute_force(folder)
    lines = lines.assign(ident=lines.file_name.str.replace(r"_resent\.psv$", ".psv", regex=True))
    first = lines.groupby("ident").received_at.min()
    keep = {}
    for r in lines.itertuples(index=False):
        if r.received_at == first[r.ident] and (r.ident, r.line_no) not in keep:
            keep[(r.ident, r.line_no)] = r
    expected = []
    for (ident, line_no), r in keep.items():
        clean = r.line[:-1] if r.line.endswith("\r") else r.line
        if line_no == 1 or clean == "":
            continue
        values, _ = parse_line(clean)
        expected.append((ident, line_no, r.received_at.to_pydatetime(), *values))
    got = [tuple(r) for r in fq.feed_redelivery_dedup(spark, str(data_root() / folder)).collect()]
    ok, why = rows_equal(got, expected)
    assert ok, why
    assert not any("_resent" in r[0] for r in got)


def test_late_arrivals_add_up(spark, folder):
    d = str(data_root() / folder)
    rep = fq.late_arrival_report(spark, d).collect()
    dedup = fq.feed_redelivery_dedup(spark, d)
    assert sum(r.records for r in rep) == dedup.count()
    for r in rep:
        assert r.late_records <= r.records
        assert (r.max_days_late is None) == (r.late_records == 0)


def test_header_constant_is_the_column_list():
    assert FEED_HEADER.split("|") == list(FLAT_COLUMNS)


def test_each_field_of_a_line_is_taken_once(spark):
    lines = spark.range(1).selectExpr(
        "'f' AS file_name", "cast(id + 2 AS int) AS line_no", "cast(id AS string) AS line", "timestamp_ntz'2022-01-01' AS received_at")
    plan = parse_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("element_at(") == len(FLAT_COLUMNS)


def test_lines_are_shuffled_once_to_drop_copies(spark):
    lines = spark.createDataFrame([("incoming/a.psv", i, "x", datetime(2022, 1, 1)) for i in range(3)], FEED_SCHEMA)
    plan = feed.first_copies(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_nothing_is_shuffled_to_leave_out_lines_of_no_load(spark, tmp_path):
    records = spark.createDataFrame([("incoming/a.psv", 1)], "file_name string, line_no int")
    left = records.join(store.loaded_lines(spark, str(tmp_path)), ["file_name", "line_no"], "left_anti")
    assert "Exchange" not in left._jdf.queryExecution().executedPlan().toString() and left.count() == 1
