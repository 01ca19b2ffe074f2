"""Approximate, sampled and model-based queries: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.functions import money
from starmart.model import MERCHANTS
from starmart.operators import approx
from starmart.operators import concentration as conc
from starmart.operators import forecast as fc
from starmart.operators.summary import StarView
from starmart.sources.tables import read_transactions


def approx_distinct_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per merchant city.

    Cities come from the merchant dimension with fan-out: a merchant key
    with k cities counts its records in each. Records are first reduced to
    distinct (merchant key, customer) pairs' sketches per key, then joined.
    """
    flat = read_transactions(spark, data_dir)
    view = StarView.from_flat(flat)
    merchants = view.dimensions[MERCHANTS]
    sketches = flat.groupBy("mcc").agg(F.hll_sketch_agg(F.col("pid"), 14).alias("__sk"))
    cities = merchants.select(F.col("mcc").alias("__m"), "merchant_city")
    j = sketches.join(cities, F.col("mcc") == F.col("__m"), "left")
    est = F.hll_sketch_estimate(F.hll_union_agg("__sk"))
    return j.groupBy("merchant_city").agg(F.coalesce(est, F.lit(0)).cast("double").alias("approx_customers"))


def approx_amount_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per month."""
    r = read_transactions(spark, data_dir).where(F.col("tdate").isNotNull() & F.col("amount").isNotNull())
    q = approx.quantiles(
        r, [cal.year("tdate").alias("year"), cal.month("tdate").alias("month")], "amount", [0.5, 0.9, 0.99]
    )
    return q.select("year", "month", F.col("q0").alias("p50"), F.col("q1").alias("p90"), F.col("q2").alias("p99"))


def approx_customer_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend deciles from approximate cut points; customers without value excluded."""
    totals = conc.entity_totals(read_transactions(spark, data_dir), "pid").where(F.col("v").isNotNull())
    tiled = approx.approximate_tiles(totals.withColumn("__vd", money.as_double("v")), "__vd", 10)
    out = conc.tile_summary(tiled)
    return out.select(
        "Decile", F.col("NumCustomers").cast("bigint"), "TotalTransactions",
        money.as_double("__value").alias("TotalTransactionValue"),
    )


def sampled_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly count and value estimated from a 10 % Bernoulli sample."""
    r = read_transactions(spark, data_dir).where(F.col("tdate").isNotNull())
    return approx.sampled_sums(
        r, [cal.year("tdate").alias("year"), cal.month("tdate").alias("month")], fraction=0.1, seed=42
    )


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant keys with the most records, from mergeable Misra-Gries summaries."""
    hh = approx.heavy_hitters(read_transactions(spark, data_dir), "mcc", support=0.015, k=1000)
    return hh.select(F.col("key").cast("int").alias("mcc"), "est_records")


def seasonal_trend_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Twelve months of forecast value after the last month of the records."""
    return fc.forecast(fc.monthly_totals(read_transactions(spark, data_dir)), horizon)

