"""The card warehouse's reports, as DataFrame functions of a :class:`StarView`.

Each report works from records plus dimension tables, so the same code
runs on flat records (``StarView.from_flat``) and on a stored star
(``star_view``). Money is summed exactly (see ``functions.money``).
Ties in ranked outputs are broken by the remaining keys, so results are
repeatable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import calendar as cal
from starmart.functions import money
from starmart.model import CARDS, CUSTOMERS, MERCHANTS, TRANS_TYPES
from starmart.operators import concentration as conc
from starmart.operators.star import Star
from starmart.operators.summary import NN, N, S, StarView, summarize
from starmart.operators.topk import top_k_within

# Exported names of the seven standard reports and their file sort orders.
STANDARD_REPORTS = (
    "TotalByCity", "TotalByYearGender", "ByCardBrandType", "Quarterly2019",
    "CubeTransactions", "MonthlyTrends", "CustomerValueDecile",
)


def star_view(star: Star) -> StarView:
    """Reports over a built or stored star: the fact plus its dimension tables."""
    return StarView(
        star.fact,
        {
            CUSTOMERS: star.customers,
            TRANS_TYPES: star.trans_types,
            MERCHANTS: star.merchants,
            CARDS: star.cards,
        },
    )


def _in_year(records: DataFrame, year: int) -> Column:
    """Records of one calendar year, as a range on the time that reaches the scan."""
    t = records.schema["tdate"].dataType
    lo = F.lit(f"{year:04d}-01-01 00:00:00").cast(t)
    hi = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast(t)
    cond = (F.col("tdate") >= lo) & (F.col("tdate") < hi)
    if "year" in records.columns:
        # A star stored by year: the same filter on the partition column prunes files.
        cond = cond & (F.col("year") == F.lit(year))
    return cond


def _dated() -> Column:
    return F.col("tdate").isNotNull()


def total_by_city(view: StarView) -> DataFrame:
    s = summarize(view, ["merchant_city"])
    return s.select("merchant_city", money.rounded(S).alias("TotalTransactionValue"))


def total_by_year_gender(view: StarView) -> DataFrame:
    s = summarize(view, ["year", "gender"])
    return s.select("year", "gender", money.rounded(S).alias("TotalTransactionValue"))


def total_by_card_brand_type(view: StarView) -> DataFrame:
    s = summarize(view, ["card_brand", "card_type"])
    return s.select(
        "card_brand", "card_type",
        F.col(N).cast("bigint").alias("NumTransactions"),
        money.rounded(S).alias("TotalTransactionValue"),
    )


def quarterly_by_trans_type(view: StarView, year: int = 2019) -> DataFrame:
    s = summarize(view, ["quarter", "trans_type"], where=_in_year(view.records, year))
    return s.select("quarter", "trans_type", money.rounded(S).alias("TotalTransactionValue"))


def transaction_cube(view: StarView, with_grouping_id: bool = False) -> DataFrame:
    """Counts for all eight groupings of year, card brand and gender.

    Without the marker, subtotal NULLs and data NULLs look alike; pass
    ``with_grouping_id`` to add it (4 year, 2 card_brand, 1 gender).
    """
    s = summarize(view, ["year", "card_brand", "gender"], grouping="cube", grouping_id="grouping_id")
    cols = ["year", "card_brand", "gender"] + (["grouping_id"] if with_grouping_id else [])
    return s.select(*cols, F.col(N).cast("bigint").alias("NumTransactions"))


def value_cube_year_brand_gender(view: StarView) -> DataFrame:
    s = summarize(view, ["year", "card_brand", "gender"], grouping="cube", grouping_id="grouping_id")
    return s.select(
        "year", "card_brand", "gender", "grouping_id",
        F.col(N).cast("bigint").alias("NumTransactions"),
        money.rounded(S).alias("TotalTransactionValue"),
    )


def _trend_columns() -> list[Column]:
    return [
        F.col(N).cast("bigint").alias("NumTransactions"),
        money.as_double(S).alias("TotalTransactionValue"),
        money.mean(S, NN).alias("AvgTransactionValue"),
    ]


def monthly_trends(view: StarView) -> DataFrame:
    """Count, total and mean per calendar month; undated records are dropped."""
    s = summarize(view, ["year", "month", "month_name"], where=_dated())
    return s.select("year", "month", "month_name", *_trend_columns())


def monthly_trends_by_card_brand(view: StarView) -> DataFrame:
    s = summarize(view, ["year", "month", "card_brand"], where=_dated())
    return s.select("year", "month", "card_brand", *_trend_columns())


def total_by_city_year(view: StarView) -> DataFrame:
    s = summarize(view, ["merchant_city", "year"])
    return s.select("merchant_city", "year", money.rounded(S).alias("TotalTransactionValue"))


def rollup_year_quarter_month(view: StarView) -> DataFrame:
    """Grand total, year, quarter and month levels in one result."""
    s = summarize(view, ["year", "quarter", "month"], grouping="rollup", grouping_id="__gid")
    level = (
        F.when(F.col("__gid") == 7, 0).when(F.col("__gid") == 3, 1)
        .when(F.col("__gid") == 1, 2).otherwise(3)
    )
    return s.select(
        level.cast("int").alias("level"), "year", "quarter", "month",
        F.col(N).cast("bigint").alias("NumTransactions"),
        money.rounded(S).alias("TotalTransactionValue"),
    )


def customer_totals(view: StarView) -> DataFrame:
    """Rows and value per customer key, from the records alone (no fan-out)."""
    t = conc.entity_totals(view.records, "pid")
    return t.select(
        "pid", F.col("n").cast("bigint").alias("NumTransactions"),
        money.as_double("v").alias("TotalTransactionValue"),
    )


def _decile_columns(extra: list[str] | None = None) -> list:
    return (extra or []) + [
        "Decile", F.col("NumCustomers").cast("bigint").alias("NumCustomers"),
        "TotalTransactions", money.as_double("__value").alias("TotalTransactionValue"),
    ]


def customer_value_deciles(view: StarView, **numbering) -> DataFrame:
    """Customers ranked by spend into ten near-equal groups, 1 spending most."""
    tiled = conc.assign_tiles(conc.entity_totals(view.records, "pid"), "pid", 10, **numbering)
    return conc.tile_summary(tiled).select(*_decile_columns())


def customer_value_share(view: StarView, **numbering) -> DataFrame:
    tiled = conc.assign_tiles(conc.entity_totals(view.records, "pid"), "pid", 10, **numbering)
    return conc.with_share(conc.tile_summary(tiled)).select(*_decile_columns(), "ShareOfTotalValue")


def customer_decile_membership(view: StarView, **numbering) -> DataFrame:
    tiled = conc.assign_tiles(conc.entity_totals(view.records, "pid"), "pid", 10, **numbering)
    return tiled.select(
        "pid", F.col("n").cast("bigint").alias("NumTransactions"),
        money.as_double("v").alias("TotalTransactionValue"), "Decile",
    )


def customer_value_deciles_by_year(view: StarView, **numbering) -> DataFrame:
    dated = view.records.where(_dated()).withColumn("year", cal.year("tdate"))
    totals = conc.entity_totals(dated, "pid", ["year"])
    tiled = conc.assign_tiles_within(totals, ["year"], "pid", 10, **numbering)
    return conc.tile_summary(tiled, ["year"]).select(*_decile_columns(["year"]))


def city_value_share(view: StarView) -> DataFrame:
    """Each city's share of the value of all cities (fan-out counted in both)."""
    s = summarize(view, ["merchant_city"])
    grand = s.agg(money.resum(S)).first()[0]
    divisor = F.lit(None).cast("double") if grand is None or grand == 0 else F.lit(float(grand))
    return s.select(
        "merchant_city", money.rounded(S).alias("TotalTransactionValue"),
        (money.as_double(S) / divisor).alias("ShareOfTotalValue"),
    )


def year_over_year_city_growth(view: StarView) -> DataFrame:
    s = summarize(view, ["merchant_city", "year"], where=_dated()).select("merchant_city", "year", S)
    prev = s.select(
        F.col("merchant_city").alias("__pc"), (F.col("year") + 1).alias("__py"), F.col(S).alias("__prev")
    )
    j = s.join(prev, s["merchant_city"].eqNullSafe(prev["__pc"]) & (s["year"] == prev["__py"]), "left")
    growth = money.as_double(S) / F.nullif(money.as_double("__prev"), F.lit(0.0)) - F.lit(1.0)
    return j.select(
        "merchant_city", "year",
        money.rounded(S).alias("value"), money.rounded("__prev").alias("prev_value"),
        growth.alias("growth"),
    )


def card_type_share_by_brand(view: StarView) -> DataFrame:
    s = summarize(view, ["card_brand", "card_type"])
    per_brand = Window.partitionBy("card_brand")
    return s.select(
        "card_brand", "card_type", F.col(N).cast("bigint").alias("NumTransactions"),
        (F.col(N) / F.sum(N).over(per_brand)).cast("double").alias("share"),
    )


def refunds_by_month(view: StarView) -> DataFrame:
    r = view.records.where(_dated())
    amt = money.exact("amount")
    out = r.groupBy(cal.year("tdate").alias("year"), cal.month("tdate").alias("month")).agg(
        F.count(F.when(F.col("amount") < 0, 1)).alias("refunds"),
        F.sum(F.when(F.col("amount") < 0, amt)).alias("__refund"),
        F.sum(F.when(F.col("amount") > 0, amt)).alias("__gross"),
    )
    return out.select(
        "year", "month", F.col("refunds").cast("bigint"),
        money.rounded("__refund").alias("refund_value"), money.rounded("__gross").alias("gross_value"),
    )


# Transaction-type codes and the report columns that hold their value.
TYPE_COLUMNS = ((1, "chip"), (2, "online"), (3, "swipe"), (4, "contactless"), (5, "recurring"), (6, "refund"))


def trans_type_mix_by_quarter(view: StarView) -> DataFrame:
    """Value per quarter spread over the transaction types, one column each.

    ``other`` holds records with any other code or none. Labels are ignored.
    """
    listed = TYPE_COLUMNS
    r = view.records.where(_dated())
    amt = money.exact("amount")
    known = [code for code, _ in listed]
    aggs = [F.sum(F.when(F.col("ttc") == code, amt)).alias(label) for code, label in listed]
    aggs.append(F.sum(F.when(F.col("ttc").isNull() | ~F.col("ttc").isin(known), amt)).alias("other"))
    out = r.groupBy(cal.year("tdate").alias("year"), cal.quarter("tdate").alias("quarter")).agg(*aggs)
    names = [label for _, label in listed] + ["other"]
    return out.select("year", "quarter", *[money.rounded(n).alias(n) for n in names])


def monthly_seasonal_index(view: StarView) -> DataFrame:
    """Seasonal index per calendar month over complete years.

    For month m: mean over complete years of M(y, m) / (year total / 12),
    where complete years have records in all 12 months.
    """
    r = view.records.where(_dated() & F.col("amount").isNotNull())
    monthly = r.groupBy(cal.year("tdate").alias("year"), cal.month("tdate").alias("month")).agg(
        money.exact_sum("amount").alias("m_total")
    )
    yearly = monthly.groupBy("year").agg(
        F.count(F.lit(1)).alias("months"), money.resum("m_total").alias("y_total")
    ).where("months = 12")
    j = monthly.join(yearly, "year")
    ratio = F.try_divide(money.as_double("m_total"), money.as_double("y_total") / F.lit(12.0))
    out = j.groupBy("month").agg(F.avg(ratio).alias("seasonal_index"), F.count(F.lit(1)).cast("int").alias("years"))
    return out.select("month", cal.month_name("month", from_month_number=True).alias("month_name"), "seasonal_index", "years")


def top_merchants_per_year(view: StarView, k: int = 10) -> DataFrame:
    r = view.records.where(_dated() & F.col("mcc").isNotNull() & F.col("amount").isNotNull())
    per = r.groupBy(cal.year("tdate").alias("year"), "mcc").agg(money.exact_sum("amount").alias("__v"))
    top = top_k_within(per, ["year"], [F.col("__v").desc(), F.col("mcc").asc()], k, "rank", spread_by="mcc")
    return top.select("year", F.col("rank").cast("int"), "mcc", money.rounded("__v").alias("value"))


def standard_reports(view: StarView, year: int = 2019, **numbering) -> dict[str, DataFrame]:
    """The seven exported reports, by exported name."""
    return {
        "TotalByCity": total_by_city(view),
        "TotalByYearGender": total_by_year_gender(view),
        "ByCardBrandType": total_by_card_brand_type(view),
        "Quarterly2019": quarterly_by_trans_type(view, year),
        "CubeTransactions": transaction_cube(view),
        "MonthlyTrends": monthly_trends(view),
        "CustomerValueDecile": customer_value_deciles(view, **numbering),
    }


COUNTS = ("NumTransactions", "TotalTransactions")
VALUE = "TotalTransactionValue"
_MEASURES = (*COUNTS, VALUE, "NumCustomers", "AvgTransactionValue")


def stacked(reports: dict[str, DataFrame]) -> DataFrame:
    """All rows of standard reports in one table: up to three groups as text, number of transactions and value."""

    def rows(name: str, df: DataFrame) -> DataFrame:
        groups = [F.col(c).cast("string") for c in df.columns if c not in _MEASURES]
        groups += [F.lit(None).cast("string")] * (3 - len(groups))
        count = next((F.col(c) for c in COUNTS if c in df.columns), F.lit(None))
        value = F.col(VALUE) if VALUE in df.columns else F.lit(None)
        return df.select(
            F.lit(name).alias("report_name"), *[g.alias(f"group_{i}") for i, g in enumerate(groups, 1)],
            count.cast("bigint").alias("records"), value.cast("double").alias("total_value"),
        )

    return reduce(DataFrame.unionAll, [rows(name, df) for name, df in reports.items()])


def control_totals(records: DataFrame, reports: dict[str, DataFrame], year: int = 2019) -> DataFrame:
    """Per standard report: its transactions and value, those of the records it is about, and the difference in value.

    Records whose key has several attribute rows count several times in a report, and undated
    records are missing from some; both show here. Of the quarterly report only the
    records of its year count.
    """
    in_year = _in_year(records, year)
    of_year = F.when(in_year, money.exact("amount"))
    n, total, n_year, total_year = records.agg(
        F.count(F.lit(1)), money.exact_sum("amount"), F.count_if(in_year), F.sum(of_year).cast(money.TOTAL_DECIMAL)
    ).first()

    def check(name: str, df: DataFrame) -> DataFrame:
        count = next((F.coalesce(F.sum(c), F.lit(0)) for c in COUNTS if c in df.columns), F.lit(None))
        if name == "CubeTransactions":
            count = count / 8  # every record stands in eight groupings
        value = money.exact_sum(VALUE) if VALUE in df.columns else F.lit(None).cast(money.TOTAL_DECIMAL)
        theirs = (n_year, total_year) if name == "Quarterly2019" else (n, total)
        fact_value = F.lit(theirs[1]).cast(money.TOTAL_DECIMAL)
        return df.agg(count.cast("bigint").alias("n"), value.alias("v")).select(
            F.lit(name).alias("report_name"), F.col("n").alias("report_records"), money.as_double("v").alias("report_value"),
            F.lit(theirs[0]).cast("bigint").alias("fact_records"), money.as_double(fact_value).alias("fact_value"),
            money.rounded(F.col("v") - fact_value).alias("value_difference"),
        )

    return reduce(DataFrame.unionAll, [check(name, df) for name, df in reports.items()])


def report_file_order(name: str) -> list[Column]:
    """Row order of an exported report file, ties broken by the other keys."""
    a, d = (lambda c: F.col(c).asc_nulls_first()), (lambda c: F.col(c).desc_nulls_last())
    return {
        "TotalByCity": [d("TotalTransactionValue"), a("merchant_city")],
        "TotalByYearGender": [d("year"), a("gender")],
        "ByCardBrandType": [a("card_brand"), a("card_type")],
        "Quarterly2019": [a("quarter"), a("trans_type")],
        "CubeTransactions": [a("year"), a("card_brand"), a("gender"), a("NumTransactions")],
        "MonthlyTrends": [a("year"), a("month")],
        "CustomerValueDecile": [a("Decile")],
    }[name]


def merchant_value_deciles(view: StarView, **numbering) -> DataFrame:
    """Merchants ranked by yearly value into ten groups (1 earns most), per year.

    Merchants are the merchant keys of dated records (NULL one merchant);
    ranking is by value descending, NULL last, ties by key.
    """
    dated = view.records.where(_dated()).withColumn("year", cal.year("tdate"))
    totals = conc.entity_totals(dated, "mcc", ["year"])
    tiled = conc.assign_tiles_within(totals, ["year"], "mcc", 10, **numbering)
    out = conc.tile_summary(tiled, ["year"])
    return out.select(
        "year", "Decile", F.col("NumCustomers").cast("bigint").alias("NumMerchants"), "TotalTransactions",
        money.as_double("__value").alias("TotalTransactionValue"),
    )
