"""Deleting transactions past their retention period from a stored star.

The tables are written anew without the removed rows, as files that still hold
deleted rows would not count as deleted. The caller then points readers to the new folder
and drops the old one.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import money
from starmart.plans.jobs import run_together

CUTOFF = "2018-01-01 00:00:00"
PURGED_MONTHS = "PurgedMonths"


def purge_before(
    spark: SparkSession, fact: DataFrame, dimensions: dict[str, tuple[DataFrame, str]], folder: str,
    cutoff: str = CUTOFF, purged: DataFrame | None = None,
) -> DataFrame:
    """Write the star without the transactions before ``cutoff`` into the unused ``folder``.

    ``dimensions`` maps a table's name to its rows and key. Its rows go if only removed transactions
    have their key; rows that no transaction has stay. Number and value of the removed transactions are
    kept per month in the table PurgedMonths, together with those of earlier purges in ``purged``.
    Transactions without a time stay. Returns the rows removed and kept of each table.
    """
    expired = F.coalesce(F.col("tdate") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    tables, kept = {"Fact": fact}, {"Fact": fact.where(~expired)}
    for name, (rows, key) in dimensions.items():
        gone = fact.groupBy(key).agg(F.bool_and(expired).alias("gone")).where("gone").select(key)
        tables[name], kept[name] = rows, rows.join(gone, key, "left_anti").select(*rows.columns)
    month = F.trunc(F.to_date("tdate"), "month").alias("month")
    months = fact.where(expired).groupBy(month).agg(F.count("*").alias("records"), money.exact_sum("amount").alias("value"))
    if purged is not None:
        months = months.unionByName(purged).groupBy("month").agg(F.sum("records").alias("records"), money.resum("value").alias("value"))
    run_together({
        name: partial(df.write.parquet, f"{folder}/{name}") for name, df in {**kept, PURGED_MONTHS: months}.items()
    })

    def removed(name: str) -> DataFrame:
        left = spark.read.parquet(f"{folder}/{name}").count()
        return tables[name].agg((F.count("*") - left).alias("rows_removed")).select(
            F.lit(name).alias("table_name"), "rows_removed", F.lit(left).cast("bigint").alias("rows_kept")
        )

    return reduce(DataFrame.unionAll, map(removed, tables))
