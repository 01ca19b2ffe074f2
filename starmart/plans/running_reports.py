"""The seven reports kept current from each new load alone.

A load leaves partial sums, small against its records, and the dimension rows that it
brings. Sums of all loads add up to those of all records, and they are kept by dimension key,
so an attribute row that comes later applies to earlier records too. Reports read
these tables only, never the records of earlier loads.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import NATURAL_DIMENSIONS
from starmart.operators.dimensions import natural_dimension
from starmart.operators.summary import NN, N, S, StarView, measures
from starmart.plans import reports as rep
from starmart.plans.jobs import run_together, write_reports
from starmart.session import stored_once
from starmart.sources import store

#: Partial sums that a load leaves: the keys they are kept by, and the period to whose start times are cut.
SUMS = {
    "MerchantSums": (("mcc",), None),
    "CustomerSums": (("pid", "card_brand"), "year"),
    "TypeSums": (("ttc", "card_brand", "card_type"), "month"),
}


def _partial_sums(records: DataFrame, keys: tuple[str, ...], period: str | None) -> DataFrame:
    time = [F.trunc(F.to_date("tdate"), period).cast("timestamp_ntz").alias("tdate")] if period else []
    n, total, non_null = measures(records)
    return records.groupBy(*keys, *time).agg(n.alias(N), total.alias(S), non_null.alias(NN))


def add_load(spark: SparkSession, folder: str, records: DataFrame) -> int:
    """Add the sums and dimension rows of a load to those in ``folder``; returns the number of records that were new.

    Records that carry file_name and line_no count once, however often their file is
    loaded; records without them are all new. The load becomes visible last, so one that stops
    part-way is never seen and can be repeated.
    """
    from_files = "file_name" in records.columns
    if from_files:
        records = records.join(store.loaded_lines(spark, folder), ["file_name", "line_no"], "left_anti")
    fresh = stored_once(records, "new-records")
    n_fresh = fresh.count()
    if not n_fresh:
        return 0
    summed = StarView.from_flat(fresh).records
    tables = {name: _partial_sums(summed, *by) for name, by in SUMS.items()}
    tables |= {d.table: natural_dimension(fresh, d) for d in NATURAL_DIMENSIONS}
    if from_files:
        tables[store.LOADED_LINES] = fresh.select("file_name", "line_no")
    attempt = f"load-{uuid.uuid4().hex}"
    run_together({
        name: partial(df.withColumn(store.LOAD_ID, F.lit(attempt)).write.mode("append").parquet, f"{folder}/{name}")
        for name, df in tables.items()
    })
    store.finish_load(spark, folder, attempt)
    return n_fresh


def current_reports(spark: SparkSession, folder: str, year: int = 2019) -> dict[str, DataFrame]:
    """The seven reports over the records of all loads, by exported name."""
    loads = store.committed_loads(spark, folder)
    table = lambda name: spark.read.parquet(f"{folder}/{name}").where(F.col(store.LOAD_ID).isin(loads)).drop(store.LOAD_ID)
    dims = {d: table(d.table).distinct() for d in NATURAL_DIMENSIONS}
    merchants, customers, types = (StarView(table(name), dims) for name in SUMS)
    return {
        "TotalByCity": rep.total_by_city(merchants),
        "TotalByYearGender": rep.total_by_year_gender(customers),
        "ByCardBrandType": rep.total_by_card_brand_type(types),
        "Quarterly2019": rep.quarterly_by_trans_type(types, year),
        "CubeTransactions": rep.transaction_cube(customers),
        "MonthlyTrends": rep.monthly_trends(types),
        "CustomerValueDecile": rep.customer_value_deciles(customers),
    }


def refresh_reports(spark: SparkSession, folder: str, records: DataFrame, year: int = 2019) -> dict[str, str]:
    """Add a load and write the seven reports anew under ``<folder>/reports``; returns their paths."""
    add_load(spark, folder, records)
    return write_reports(current_reports(spark, folder, year), f"{folder}/reports")
