"""How many customers return in the months after their first transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def retention_cohorts(flat: DataFrame) -> DataFrame:
    """One row per cohort (customers by month of their first transaction) and month in which some of them are active.

    A customer's records shrink to distinct months before the shuffle, so busy customers
    cost no more than others. Records without a customer key or time are left out.
    """
    month = F.trunc(F.col("tdate").cast("date"), "month")
    customers = flat.where("pid is not null and tdate is not null").groupBy("pid").agg(F.collect_set(month).alias("months"))
    active = customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    number = lambda c: F.year(c) * 12 + F.month(c)
    counts = active.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_since")).agg(
        F.count("*").alias("active_customers")
    )
    everyone = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", everyone.alias("cohort_customers"), "active_customers",
        (F.col("active_customers") / everyone).alias("retention"),
    )
