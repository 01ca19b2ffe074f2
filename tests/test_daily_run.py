"""The daily job: files held back, released by a sound copy, and reports over old and new records."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from table_checks import data_root, rows_equal
from starmart.functions import money
from starmart.operators.quality import feed_completeness
from starmart.operators.summary import StarView
from starmart.plans import jobs
from starmart.plans import reports as rep
from starmart.schema import FLAT_COLUMNS, REPORT_DDL
from starmart.session import fresh_dir
from starmart.sources import store
from starmart.sources.delimited import read_delimited
from starmart.sources.feed import redelivery_dedup
from starmart.sources.tables import read_feed, read_table, read_transactions


def collect(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def days(spark):
    """Lines of a first day and of all days, with the manifest. The cut-short copy of a file is followed by a whole one."""
    data_dir = str(data_root() / "sf0.001")
    lines, manifest = read_feed(spark, data_dir), read_table(spark, data_dir, "feed_manifest")
    status = feed_completeness(lines, manifest)
    cut = status.where("status = 'ok' and delivered_lines > 4").orderBy("received_at", "file_name").first()
    one = lines.where((F.col("file_name") == cut.file_name) & (F.col("received_at") == F.lit(cut.received_at)))
    late = F.lit(lines.agg(F.max("received_at")).first()[0] + timedelta(days=1))
    others = lines.where(F.col("file_name") != cut.file_name)
    first = others.where("received_at < '2022-02-01'").unionByName(one.where("line_no < 4"))
    every = others.unionByName(one.where("line_no < 4")).unionByName(one.withColumn("received_at", late))
    return data_dir, first, every, manifest, cut.file_name


def test_daily_runs(spark, days):
    data_dir, first, every, manifest, cut = days
    folder = fresh_dir(spark, "test-daily")
    flat = read_transactions(spark, data_dir)
    jobs.build_and_store(spark, flat, f"{folder}/schema")
    before = collect(store.load_star(spark, f"{folder}/schema").fact.select("tid", "cid"))

    jobs.daily_run(spark, folder, first, manifest)
    held = {r.file_name: r.status for r in spark.read.parquet(f"{folder}/{jobs.HELD_FILES}").collect()}
    assert held[cut] == "truncated"
    assert cut not in {r[0] for r in store.loaded_lines(spark, f"{folder}/schema").select("file_name").distinct().collect()}

    tables = sorted(collect(jobs.daily_run(spark, folder, every, manifest)))
    assert cut in {r[0] for r in store.loaded_lines(spark, f"{folder}/schema").select("file_name").distinct().collect()}
    loads = store.committed_loads(spark, f"{folder}/schema")
    assert sorted(collect(jobs.daily_run(spark, folder, every, manifest))) == tables
    assert store.committed_loads(spark, f"{folder}/schema") == loads and len(loads) == 3

    sound = feed_completeness(every, manifest).where(~F.col("status").isin(*jobs.UNSOUND)).select("file_name", "received_at")
    records = flat.unionByName(redelivery_dedup(every.join(sound, ["file_name", "received_at"])).select(*FLAT_COLUMNS))
    fact = store.load_star(spark, f"{folder}/schema").fact
    assert set(before) <= set(collect(fact.select("tid", "cid")))
    totals = {name: (n, value) for name, n, value in tables}
    assert len(totals) == 13 and totals["DimDate"][1] is None
    assert totals["Fact"] == (records.count(), records.agg(money.as_double(money.exact_sum("amount"))).first()[0])
    for name, report in rep.standard_reports(StarView.from_flat(records)).items():
        stored = collect(read_delimited(spark, f"{folder}/reports/{name}.csv", REPORT_DDL[name]))
        ok, why = rows_equal(stored, collect(report))
        assert ok, f"{name}: {why}"
        assert totals[name][0] == len(stored)
