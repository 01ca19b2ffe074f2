"""Deleting old transactions from a stored star."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.plans.purge import PURGED_MONTHS, purge_before
from starmart.session import fresh_dir
from starmart.sources.tables import read_registry, read_table
from table_checks import data_root


def test_later_purges_continue_earlier_ones(spark):
    data_dir = str(data_root() / "odd")
    start = {"Fact": read_table(spark, data_dir, "stored_fact"), "DimCustomers": read_table(spark, data_dir, "stored_customers"),
             "DimCards": read_registry(spark, data_dir)}

    def purge(tables, cutoff):
        folder, dims = fresh_dir(spark, "test-purge"), {"DimCustomers": (tables["DimCustomers"], "pid"), "DimCards": (tables["DimCards"], "cid")}
        result = purge_before(spark, tables["Fact"], dims, folder, cutoff, tables.get(PURGED_MONTHS))
        counts = {r.table_name: (r.rows_removed, r.rows_kept) for r in result.collect()}
        return counts, {name: spark.read.parquet(f"{folder}/{name}") for name in (*start, PURGED_MONTHS)}

    first, early = purge(start, "2017-05-10 00:00:00")
    assert all(removed > 0 for removed, _ in first.values())
    assert all(sum(first[name]) == df.count() for name, df in start.items())
    again, same = purge(early, "2017-05-10 00:00:00")
    assert all(removed == 0 for removed, _ in again.values())
    _, stepwise = purge(same, "2018-01-01 00:00:00")
    _, at_once = purge(start, "2018-01-01 00:00:00")
    for name in at_once:
        assert sorted(map(repr, stepwise[name].collect())) == sorted(map(repr, at_once[name].collect())), name
    assert stepwise["Fact"].exceptAll(start["Fact"]).isEmpty()
    months = stepwise[PURGED_MONTHS].agg(F.sum("records")).first()[0]
    assert months + stepwise["Fact"].count() == start["Fact"].count()
