"""Loads into a stored fact, and reports on a star resolved as of each transaction."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators.summary import StarView
from starmart.plans.reports import standard_reports
from starmart.plans.stored_star import star_as_of_transaction_date
from starmart.session import fresh_dir
from starmart.sources import fact_store
from starmart.sources.store import committed_loads
from starmart.sources.tables import read_registry, read_table
from table_checks import data_root


def test_loads_can_be_repeated_split_and_reordered(spark):
    table = lambda name: read_table(spark, str(data_root() / "odd"), name)
    deliveries, registry = table("record_deliveries"), read_registry(spark, str(data_root() / "odd"))
    middle = deliveries.agg(F.median("delivery_no")).first()[0]
    early, late = deliveries.where(F.col("delivery_no") <= middle), deliveries.where(F.col("delivery_no") > middle)
    results = []
    for loads in ([deliveries, deliveries], [early, late, early]):
        folder = fresh_dir(spark, "test-store")
        fact_store.create(table("stored_fact"), registry, folder)
        written = [fact_store.load_deliveries(spark, folder, load) for load in loads]
        assert written[-1] == 0 and all(written[:-1])
        assert len(committed_loads(spark, folder)) == len(loads)
        # Keys follow the order of arrival, so the loads are compared by record.
        results.append(sorted(map(repr, fact_store.read_fact(spark, folder).drop("tid", "cid").collect())))
        cards = fact_store.read_registry(spark, folder)
        assert cards.count() == cards.select("cid").distinct().count() > registry.count()
        assert late.where("cardno is not null").join(cards, "cardno", "left_anti").isEmpty()
    assert results[0] == results[1]


def test_unfinished_load_is_invisible(spark, monkeypatch):
    table = lambda name: read_table(spark, str(data_root() / "sf0.001"), name)
    folder = fresh_dir(spark, "test-store")
    fact_store.create(table("stored_fact"), read_registry(spark, str(data_root() / "sf0.001")), folder)
    with monkeypatch.context() as stopped:
        stopped.setattr(fact_store, "finish_load", lambda *_: None)
        fact_store.load_deliveries(spark, folder, table("record_deliveries"))
    assert fact_store.read_fact(spark, folder).exceptAll(table("stored_fact")).isEmpty()
    written = fact_store.load_deliveries(spark, folder, table("record_deliveries"))
    assert written and fact_store.read_fact(spark, folder).count() == fact_store.read_fact(spark, folder).select("tid").distinct().count()


def test_reports_run_on_the_resolved_star(spark):
    data_dir = str(data_root() / "sf0.001")
    resolved = star_as_of_transaction_date(spark, data_dir)
    resolved.write.parquet(path := fresh_dir(spark, "test-resolved"))
    reports = standard_reports(StarView(spark.read.parquet(path)))
    n_rows = read_table(spark, data_dir, "stored_fact").count()
    assert reports["ByCardBrandType"].agg(F.sum("NumTransactions")).first()[0] == n_rows
    assert all(not report.isEmpty() for report in reports.values())
