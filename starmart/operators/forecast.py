"""Seasonal trend model of monthly value, and forecasts from it.

The model is the classical multiplicative decomposition: a linear trend in
the month index, fitted by least squares (``regr_slope`` and
``regr_intercept``), times a seasonal factor per calendar month, the mean
ratio of actual to trend in that month. Monthly totals are a small table
(one row per month), so the fit is a few aggregates over it; the heavy
work is the monthly aggregation of the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.functions import money


def monthly_totals(records: DataFrame) -> DataFrame:
    """Exact monthly value of dated records: year, month, t (month index), value."""
    r = records.where(F.col("tdate").isNotNull() & F.col("amount").isNotNull())
    m = r.groupBy(cal.year("tdate").alias("year"), cal.month("tdate").alias("month")).agg(
        money.exact_sum("amount").alias("__v")
    )
    return m.select(
        "year", "month", (F.col("year") * 12 + F.col("month") - 1).alias("t"),
        money.as_double("__v").alias("value"),
    )


def fit_seasonal_trend(monthly: DataFrame) -> tuple[dict, DataFrame]:
    """Fit trend and seasonal factors.

    Returns (trend, seasonal): trend holds slope, intercept and last_t (three
    numbers from one aggregate); seasonal has one row per calendar month.
    """
    row = monthly.agg(
        F.regr_slope("value", "t").alias("slope"),
        F.regr_intercept("value", "t").alias("intercept"),
        F.max("t").alias("last_t"),
    ).first()
    trend = {"slope": row["slope"] or 0.0, "intercept": row["intercept"] or 0.0, "last_t": row["last_t"]}
    fitted = F.lit(trend["intercept"]) + F.lit(trend["slope"]) * F.col("t")
    ratios = monthly.select("month", (F.col("value") / F.nullif(fitted, F.lit(0.0))).alias("ratio"))
    seasonal = ratios.groupBy("month").agg(F.avg("ratio").alias("seasonal_factor"))
    return trend, seasonal


def forecast(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast the ``horizon`` months after the last observed month.

    Columns: year, month, month_name, trend_value, seasonal_factor,
    forecast_value. No rows when there is no monthly data.
    """
    trend, seasonal = fit_seasonal_trend(monthly)
    if trend["last_t"] is None:
        return monthly.sparkSession.createDataFrame(
            [], "year int, month int, month_name string, trend_value double, "
            "seasonal_factor double, forecast_value double"
        )
    last = int(trend["last_t"])
    steps = monthly.sparkSession.range(last + 1, last + 1 + horizon).withColumnRenamed("id", "t")
    ahead = steps.select(
        F.floor(F.col("t") / 12).cast("int").alias("year"),
        (F.col("t") % 12 + 1).cast("int").alias("month"),
        (F.lit(trend["intercept"]) + F.lit(trend["slope"]) * F.col("t")).alias("trend_value"),
    )
    out = ahead.join(F.broadcast(seasonal), "month", "left")
    factor = F.coalesce(F.col("seasonal_factor"), F.lit(1.0))
    return out.select(
        "year", "month", cal.month_name("month", from_month_number=True).alias("month_name"),
        "trend_value", factor.alias("seasonal_factor"), (F.col("trend_value") * factor).alias("forecast_value"),
    ).orderBy("year", "month")
