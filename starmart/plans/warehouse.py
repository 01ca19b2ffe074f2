"""Warehouse queries over a data folder.

Every function here takes ``(spark, data_dir)``: ``data_dir`` holds the
input tables as Parquet (``card_transactions``, ``transaction_feed``,
``card_registry``, ``trans_type_codes``). Each returns a DataFrame; queries
that write files use a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.model import CUSTOMERS, MERCHANTS, TRANS_TYPES
from starmart.operators import dimensions as dims
from starmart.operators import history as hist
from starmart.operators import star as st
from starmart.operators.linking import linked_groups
from starmart.operators.refunds import match_refunds
from starmart.operators.retention import retention_cohorts
from starmart.operators.summary import StarView
from starmart.plans import reports as rep
from starmart.sources.tables import read_transactions


# Dimensional model -----------------------------------------------------------

def transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with a dense tid 1..N in time order (ties by the other columns)."""
    return st.number_records(read_transactions(spark, data_dir))


def dimension_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer columns of records that lack ``age``: pid, pname, gender."""
    flat = read_transactions(spark, data_dir).drop("age")
    return dims.project_declared(flat, CUSTOMERS.columns, CUSTOMERS.key)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer attribute rows (pid, pname, age, gender)."""
    return dims.natural_dimension(read_transactions(spark, data_dir), CUSTOMERS)


def dim_trans_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transaction-type code and label pairs."""
    return dims.natural_dimension(read_transactions(spark, data_dir), TRANS_TYPES)


def dim_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct merchant key and city pairs."""
    return dims.natural_dimension(read_transactions(spark, data_dir), MERCHANTS)


def dim_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct card triples with a dense surrogate key cid in triple order."""
    return dims.card_dimension(read_transactions(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per observed calendar date with key, year, quarter, month, name and day."""
    return dims.date_dimension(read_transactions(spark, data_dir))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction fact: tid, customer, card, type and merchant keys, date key, time, amount."""
    return st.build_star(read_transactions(spark, data_dir)).fact


def fact_null_safe_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """tid and card key when NULL card attributes match NULL."""
    return st.build_star(read_transactions(spark, data_dir), null_safe=True).fact.select("tid", "cid")


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined back to every dimension row with an equal key (fan-out kept)."""
    return st.join_back(st.build_star(read_transactions(spark, data_dir)))


def card_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and type of each card number as dated versions, one for each stretch of equal attributes."""
    flat = read_transactions(spark, data_dir)
    versions = hist.dated_versions(flat, "cardno", ("card_brand", "card_type"), hist.hot_in(flat, "cardno"), undated=True)
    return hist.version_history(versions, "cardno")


def refund_purchase_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refund with the latest purchase of the card at the merchant that is large enough."""
    flat = read_transactions(spark, data_dir)
    n_rows = flat.count()
    return match_refunds(st.number_records(flat, n_rows=n_rows), n_rows)


def dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the five dimensions."""
    return st.dimension_counts(read_transactions(spark, data_dir))


def dim_customers_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer key with the attributes of its latest record."""
    return dims.latest_by_key(read_transactions(spark, data_dir), "pid", CUSTOMERS.attributes)


def dim_merchants_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per merchant key with the city of its latest record."""
    return dims.latest_by_key(read_transactions(spark, data_dir), "mcc", MERCHANTS.attributes)


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys with two or more attribute rows, and the records they multiply; warns if there are any."""
    flat = read_transactions(spark, data_dir)
    dims.check_conflicts(flat)
    return dims.key_conflicts(flat)


# Reports ---------------------------------------------------------------------

def total_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value per merchant city."""
    return rep.total_by_city(StarView.from_flat(read_transactions(spark, data_dir)))


def total_by_year_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value per year and customer gender."""
    return rep.total_by_year_gender(StarView.from_flat(read_transactions(spark, data_dir)))


def total_by_card_brand_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value per card brand and card type."""
    return rep.total_by_card_brand_type(StarView.from_flat(read_transactions(spark, data_dir)))


def quarterly_by_trans_type(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Value per quarter and transaction type for one year (2019 by default)."""
    return rep.quarterly_by_trans_type(StarView.from_flat(read_transactions(spark, data_dir)), year)


def transaction_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for all eight groupings of year, card brand and gender."""
    return rep.transaction_cube(StarView.from_flat(read_transactions(spark, data_dir)))


def transaction_cube_grouping_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction cube with a grouping marker."""
    return rep.transaction_cube(StarView.from_flat(read_transactions(spark, data_dir)), with_grouping_id=True)


def value_cube_year_brand_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value for all groupings of year, card brand and gender, with a marker."""
    return rep.value_cube_year_brand_gender(StarView.from_flat(read_transactions(spark, data_dir)))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and mean value per calendar month."""
    return rep.monthly_trends(StarView.from_flat(read_transactions(spark, data_dir)))


def monthly_trends_by_card_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and mean value per month and card brand."""
    return rep.monthly_trends_by_card_brand(StarView.from_flat(read_transactions(spark, data_dir)))


def total_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value per merchant city and year."""
    return rep.total_by_city_year(StarView.from_flat(read_transactions(spark, data_dir)))


def rollup_year_quarter_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value at grand-total, year, quarter and month levels."""
    return rep.rollup_year_quarter_month(StarView.from_flat(read_transactions(spark, data_dir)))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and value per customer key, from the records alone."""
    return rep.customer_totals(StarView.from_flat(read_transactions(spark, data_dir)))


def customer_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked by spend into ten near-equal groups, totalled per group."""
    return rep.customer_value_deciles(StarView.from_flat(read_transactions(spark, data_dir)))


def customer_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spend decile's share of all value."""
    return rep.customer_value_share(StarView.from_flat(read_transactions(spark, data_dir)))


def customer_decile_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: count, value and spend decile."""
    return rep.customer_decile_membership(StarView.from_flat(read_transactions(spark, data_dir)))


def customer_value_deciles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend deciles computed within each year."""
    return rep.customer_value_deciles_by_year(StarView.from_flat(read_transactions(spark, data_dir)))


def city_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant city's share of the value of all cities."""
    return rep.city_value_share(StarView.from_flat(read_transactions(spark, data_dir)))


def year_over_year_city_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and year: value, previous year's value and growth."""
    return rep.year_over_year_city_growth(StarView.from_flat(read_transactions(spark, data_dir)))


def card_type_share_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each card brand, each card type's share of transactions."""
    return rep.card_type_share_by_brand(StarView.from_flat(read_transactions(spark, data_dir)))


def refunds_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund count and value per month against gross positive value."""
    return rep.refunds_by_month(StarView.from_flat(read_transactions(spark, data_dir)))


def trans_type_mix_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value per quarter spread over the listed transaction types."""
    return rep.trans_type_mix_by_quarter(StarView.from_flat(read_transactions(spark, data_dir)))


def monthly_seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal index per calendar month over complete years."""
    return rep.monthly_seasonal_index(StarView.from_flat(read_transactions(spark, data_dir)))


def top_merchants_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants with the highest value in each year."""
    return rep.top_merchants_per_year(StarView.from_flat(read_transactions(spark, data_dir)))


def merchant_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants ranked by yearly value into ten groups per year."""
    return rep.merchant_value_deciles(StarView.from_flat(read_transactions(spark, data_dir)))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of their first transaction, and how many are active again in each later month."""
    return retention_cohorts(read_transactions(spark, data_dir))


def report_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven standard reports reconciled with the records they are about."""
    view = StarView.from_flat(read_transactions(spark, data_dir))
    return rep.control_totals(view.records, rep.standard_reports(view))


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers linked by shared card numbers, with the size of their group."""
    return linked_groups(read_transactions(spark, data_dir))
