"""Written tables: text and Parquet stores, jobs, and upserts."""

from __future__ import annotations

import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_checks import data_root, rows_equal
from starmart.operators import star as st
from starmart.operators.summary import StarView
from starmart.operators.upsert import append_new_cards, latest_customers, merge_versioned, read_versioned, write_versioned
from starmart.plans import exports as xq
from starmart.plans import jobs
from starmart.plans import reports as rep
from starmart.plans import warehouse as wq
from starmart.schema import REPORT_DDL
from starmart.sources import store
from starmart.sources.delimited import read_delimited, write_delimited
from starmart.sources.feed import redelivery_dedup
from starmart.sources.tables import read_feed, read_registry, read_transactions


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture(scope="module")
def odd():
    return str(data_root() / "odd")


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_report_written_as_one_sorted_file_and_overwritten(spark, odd, scratch_dir):
    report = rep.total_by_city(StarView.from_flat(read_transactions(spark, odd)))
    order = rep.report_file_order("TotalByCity")
    write_delimited(report.limit(3), scratch_dir, "TotalByCity", single_file=True, order=order)
    path = write_delimited(report, scratch_dir, "TotalByCity", single_file=True, order=order)
    parts = glob.glob(f"{local(path)}/part-*")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "merchant_city|TotalTransactionValue"
    values = [float(x.rsplit("|", 1)[1]) for x in lines[1:]]
    assert values == sorted(values, reverse=True)
    back = read_delimited(spark, path, REPORT_DDL["TotalByCity"])
    ok, why = rows_equal(collect(back), collect(report))
    assert ok, why


def test_csv_export_query_equals_report(spark, odd):
    ok, why = rows_equal(collect(xq.csv_export(spark, odd)), collect(wq.total_by_city(spark, odd)))
    assert ok, why


def test_fact_round_trips_through_text(spark, odd):
    ok, why = rows_equal(collect(xq.csv_roundtrip_star(spark, odd)), collect(wq.fact(spark, odd)))
    assert ok, why


def test_stored_star_keys_agree_and_counts_match(spark, odd, scratch_dir):
    folder = f"{scratch_dir}/star-keys"
    counts = {r.table_name: r.row_count for r in
              jobs.build_and_store(spark, read_transactions(spark, odd), folder, on_conflict=None).collect()}
    assert counts["Fact"] == read_transactions(spark, odd).count()
    s = store.load_star(spark, folder)
    assert s.fact.join(s.cards, "cid", "left_anti").where(F.col("cid").isNotNull()).count() == 0
    assert s.fact.join(s.dates, "date_key", "left_anti").where(F.col("date_key").isNotNull()).count() == 0
    expected = {r.table_name: r.row_count for r in wq.dimension_counts(spark, odd).collect()}
    for name, n in expected.items():
        assert counts[name] == n


def test_year_filter_reads_only_its_partition(spark, odd, scratch_dir):
    folder = f"{scratch_dir}/star-years"
    store.save_star(st.build_star(read_transactions(spark, odd)), folder)
    parts = xq.parquet_star_store(spark, odd).collect()
    assert sum(r.row_count for r in parts) == read_transactions(spark, odd).count()
    one = store.fact_for_year(spark, folder, 2019)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2019)" in plan
    assert one.count() == read_transactions(spark, odd).where(F.year("tdate") == 2019).count()


def test_reports_from_stored_star_equal_reports_from_records(spark, odd, scratch_dir):
    folder = f"{scratch_dir}/star-reports"
    jobs.build_and_store(spark, read_transactions(spark, odd), folder, on_conflict=None)
    stored = rep.star_view(store.load_star(spark, folder))
    direct = StarView.from_flat(read_transactions(spark, odd))
    for name in ("total_by_city", "total_by_year_gender", "total_by_card_brand_type",
                 "quarterly_by_trans_type", "transaction_cube", "monthly_trends", "customer_value_deciles"):
        fn = getattr(rep, name)
        ok, why = rows_equal(collect(fn(stored)), collect(fn(direct)))
        assert ok, f"{name}: {why}"


def test_full_refresh_writes_thirteen_tables_and_is_repeatable(spark, odd, scratch_dir):
    out = f"{scratch_dir}/refresh"
    src = str(data_root() / "odd" / "card_transactions.parquet")
    first = {r.table_name: r.row_count for r in jobs.full_refresh(spark, src, out).collect()}
    assert len(first) == 13
    fact1 = collect(store.read_table(spark, f"{out}/schema", "Fact"))
    second = {r.table_name: r.row_count for r in jobs.full_refresh(spark, src, out).collect()}
    assert first == second
    ok, why = rows_equal(collect(store.read_table(spark, f"{out}/schema", "Fact")), fact1)
    assert ok, why
    for name in rep.STANDARD_REPORTS:
        assert len(glob.glob(f"{local(out)}/reports/{name}.csv/part-*")) == 1


def test_full_refresh_from_text_input(spark, odd, scratch_dir):
    src = write_delimited(read_transactions(spark, odd), f"{scratch_dir}/text-in", "cards")
    counts = {r.table_name: r.row_count for r in
              jobs.full_refresh(spark, src, f"{scratch_dir}/refresh-text", input_format="csv").collect()}
    assert counts["Fact"] == read_transactions(spark, odd).count()


def test_strict_build_stops_before_the_fact(spark, odd, scratch_dir):
    folder = f"{scratch_dir}/strict"
    with pytest.raises(ValueError):
        jobs.build_and_store(spark, read_transactions(spark, odd), folder, on_conflict="error")
    assert not os.path.exists(f"{local(folder)}/Fact")


def test_registry_keeps_keys_and_numbers_new_cards(spark, odd, scratch_dir):
    path = f"{scratch_dir}/registry"
    read_registry(spark, odd).write.mode("overwrite").parquet(path)
    before = collect(spark.read.parquet(path))
    top = max(r[0] for r in before)
    added = append_new_cards(spark, path, read_transactions(spark, odd)).collect()
    after = spark.read.parquet(path)
    assert set(before) <= set(collect(after))
    new = sorted(collect(after.where(F.col("cid") > top)), key=lambda r: r[0])
    assert [r[0] for r in new] == list(range(top + 1, top + 1 + len(new)))
    assert [r[1] for r in new] == sorted(r[1] for r in new)
    assert len(new) == len(added) > 0
    flat = read_transactions(spark, odd).toPandas()
    known = {r[1] for r in before}
    assert {r[1] for r in new} == set(flat.cardno.dropna()) - known
    again = append_new_cards(spark, path, read_transactions(spark, odd)).count()
    assert again == 0 and spark.read.parquet(path).count() == after.count()


def test_customer_merge_matches_latest_rule_and_writes_only_changes(spark, odd, scratch_dir):
    batch = read_transactions(spark, odd)
    feed = redelivery_dedup(read_feed(spark, odd))
    path, before = f"{scratch_dir}/customers", latest_customers(batch).drop("is_new")
    write_versioned(before, path)
    stamps = {f: os.path.getmtime(f) for f in glob.glob(f"{local(path)}/version=*/*.parquet")}
    updates = latest_customers(batch, feed).drop("is_new")
    version = merge_versioned(spark, path, updates, "pid")
    stored = read_versioned(spark, path, "pid").drop("since")
    ok, why = rows_equal(collect(stored), collect(updates))
    assert ok, why
    # brute force of the latest-record rule over both sources
    b = batch.toPandas().assign(src=0, received_at=pd.NaT, file_name=None, line_no=None)
    f = feed.toPandas().assign(src=1)
    rows = pd.concat([b, f], ignore_index=True)
    rows = rows[rows.pid.notna()]
    expected = {}
    for r in rows.itertuples(index=False):
        key = (
            pd.Timestamp.min if pd.isna(r.tdate) else r.tdate, r.src,
            pd.Timestamp.min if pd.isna(r.received_at) else r.received_at, r.file_name or "", r.line_no or 0,
        )
        cur = expected.get(r.pid)
        if cur is None or key > cur[0]:
            expected[r.pid] = (key, r)
    exp = {int(p): (v[1].pname, v[1].age, v[1].gender) for p, v in expected.items()}
    got = {r.pid: (r.pname, r.age, r.gender) for r in stored.collect()}
    mism = [p for p in exp if exp[p] != tuple(None if pd.isna(x) else x for x in got.get(p, (None,) * 3))]
    assert len(got) == len(exp) and len(mism) <= len(exp) * 0.01, mism[:5]
    assert stamps and all(os.path.getmtime(f) == t for f, t in stamps.items()), "a merge leaves stored files alone"
    written = collect(spark.read.parquet(f"{path}/version={version}"))
    assert len(written) > 0 and set(written) == set(collect(updates)) - set(collect(before))
    again = merge_versioned(spark, path, updates, "pid")
    assert spark.read.parquet(f"{path}/version={again}").count() == 0


def test_incremental_load_keeps_keys_and_is_idempotent(spark, odd, scratch_dir):
    folder = f"{scratch_dir}/incremental"
    jobs.build_and_store(spark, read_transactions(spark, odd), folder, on_conflict=None)
    old = store.load_star(spark, folder)
    old_fact = collect(old.fact.select("tid", "pid", "cid", "amount"))
    old_cards = collect(old.cards)
    n_old = len(old_fact)
    records = redelivery_dedup(read_feed(spark, odd))
    counts = {r.table_name: r.row_count for r in jobs.incremental_load(spark, folder, records).collect()}
    new = store.load_star(spark, folder)
    assert counts["Fact"] == n_old + records.count()
    assert set(old_fact) <= set(collect(new.fact.select("tid", "pid", "cid", "amount")))
    assert set(old_cards) <= set(collect(new.cards))
    tids = sorted(r[0] for r in collect(new.fact.select("tid")))
    assert tids == list(range(1, len(tids) + 1))
    cids = [r[0] for r in collect(new.cards.select("cid"))]
    assert len(cids) == len(set(cids))
    again = {r.table_name: r.row_count for r in jobs.incremental_load(spark, folder, records).collect()}
    assert again == counts


@pytest.mark.parametrize("last_table", [store.LOADED_LINES, store.FINISHED_LOADS])
def test_incremental_load_that_stops_before_its_end_is_invisible(spark, odd, scratch_dir, monkeypatch, last_table):
    from pyspark.sql.readwriter import DataFrameWriter

    folder = f"{scratch_dir}/incremental-crash-{last_table}"
    jobs.build_and_store(spark, read_transactions(spark, odd), folder, on_conflict=None)
    before = {r.table_name: r.row_count for r in store.stored_counts(spark, folder).collect()}
    records = redelivery_dedup(read_feed(spark, odd))
    real = DataFrameWriter.parquet

    def crash_on_last_table(self, path, *args, **kwargs):
        if path.endswith(last_table):
            raise RuntimeError("made-up crash before the last write")
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", crash_on_last_table)
    with pytest.raises(RuntimeError):
        jobs.incremental_load(spark, folder, records)
    monkeypatch.setattr(DataFrameWriter, "parquet", real)
    assert {r.table_name: r.row_count for r in store.stored_counts(spark, folder).collect()} == before

    after = {r.table_name: r.row_count for r in jobs.incremental_load(spark, folder, records).collect()}
    clean = f"{scratch_dir}/incremental-clean-{last_table}"
    jobs.build_and_store(spark, read_transactions(spark, odd), clean, on_conflict=None)
    expected = {r.table_name: r.row_count for r in jobs.incremental_load(spark, clean, records).collect()}
    assert after == expected
    got = collect(store.read_table(spark, folder, "Fact"))
    want = collect(store.read_table(spark, clean, "Fact"))
    ok, why = rows_equal(got, want)
    assert ok, why
