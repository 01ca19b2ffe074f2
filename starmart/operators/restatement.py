"""How deliveries changed monthly figures that were already reported.

A delivered record takes its earlier rows out of their months and puts new ones in. Only these
movements are summed, so the fact is read once, however many deliveries there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import money


def _moved(delivery_no: Column, n: Column) -> list[Column]:
    """n rows that enter a month with a delivery, or leave it if n is negative."""
    value = (F.coalesce("value", F.lit(0)) * n).cast(money.TOTAL_DECIMAL)
    return [delivery_no.alias("delivery_no"), F.col("month"), n.alias("n"), value.alias("value")]


def monthly_restatements(fact: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per delivery and month that it changed: rows and value after it, and their changes.

    The greatest delivery number of a record counts, and its values replace those of all stored rows of the
    record, NULLs included. Records without a time form a month of their own (NULL).
    """
    month, value = F.trunc(F.to_date("tdate"), "month").alias("month"), money.exact("amount").alias("value")
    once = deliveries.select("record_id", "delivery_no", month, value).dropDuplicates(["record_id", "delivery_no"])
    stored = fact.select("record_id", month, value)

    first = once.groupBy("record_id").agg(F.min("delivery_no").alias("first"))
    replaced = stored.join(first, "record_id")
    rows_of = replaced.groupBy("record_id").agg(F.count("*").cast("long").alias("k"))
    of_record = Window.partitionBy("record_id").orderBy("delivery_no")
    versions = once.withColumn("next", F.lead("delivery_no").over(of_record)).join(rows_of, "record_id", "left")
    k = F.coalesce("k", F.lit(1).cast("long"))

    moves = stored.select(*_moved(F.lit(None).cast("long"), F.lit(1).cast("long")))
    for part in (
        replaced.select(*_moved(F.col("first"), F.lit(-1).cast("long"))),
        versions.select(*_moved(F.col("delivery_no"), k)),
        versions.where("next is not null").select(*_moved(F.col("next"), -k)),
    ):
        moves = moves.unionAll(part)
    changes = moves.groupBy("delivery_no", "month").agg(F.sum("n").alias("n"), money.resum("value").alias("value"))
    so_far = Window.partitionBy("month").orderBy(F.asc_nulls_first("delivery_no")).rowsBetween(Window.unboundedPreceding, 0)
    after = changes.select("*", F.sum("n").over(so_far).alias("records"), F.sum("value").over(so_far).alias("total"))
    return after.where("delivery_no is not null and (n != 0 or value != 0)").select(
        "delivery_no", "month", "records", money.as_double("total").alias("total_value"),
        F.col("n").alias("records_change"), money.as_double("value").alias("value_change"),
    )
