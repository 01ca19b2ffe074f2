"""Reports kept current from partial sums equal those computed afresh, however records are divided into loads."""

from __future__ import annotations

import pytest

from starmart.operators.summary import StarView
from starmart.plans import running_reports as run
from starmart.plans.exports import incremental_report_refresh
from starmart.plans.reports import stacked, standard_reports
from starmart.schema import FLAT_COLUMNS
from starmart.session import fresh_dir, stored_once
from starmart.sources.feed import redelivery_dedup
from starmart.sources.store import committed_loads
from starmart.sources.tables import read_feed, read_transactions
from table_checks import data_root, rows_equal


def afresh(spark, data_dir):
    delivered = redelivery_dedup(read_feed(spark, data_dir)).select(*FLAT_COLUMNS)
    everything = stored_once(read_transactions(spark, data_dir).unionByName(delivered), "test-records")
    return stacked(standard_reports(StarView.from_flat(everything))).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equal_to_reports_computed_afresh(spark, folder):
    data_dir = str(data_root() / folder)
    ok, why = rows_equal(incremental_report_refresh(spark, data_dir).collect(), afresh(spark, data_dir))
    assert ok, why


def test_repeated_and_interrupted_loads_change_nothing(spark, monkeypatch):
    data_dir, folder = str(data_root() / "odd"), fresh_dir(spark, "test-running")
    delivered = redelivery_dedup(read_feed(spark, data_dir))
    with monkeypatch.context() as stopped:
        stopped.setattr(run.store, "finish_load", lambda *_: None)
        run.add_load(spark, folder, delivered)
    # Files first, batch records last, some lines of a file in a load of their own.
    some = run.add_load(spark, folder, delivered.where("line_no % 3 = 0"))
    rest = run.add_load(spark, folder, delivered)
    assert some and rest and some + rest == delivered.count()
    assert run.add_load(spark, folder, delivered) == 0
    run.add_load(spark, folder, read_transactions(spark, data_dir))
    assert len(committed_loads(spark, folder)) == 4
    ok, why = rows_equal(stacked(run.current_reports(spark, folder)).collect(), afresh(spark, data_dir))
    assert ok, why
