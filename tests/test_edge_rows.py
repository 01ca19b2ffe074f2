"""Seven made-up records with answers worked out by hand.

They hold a customer whose age changes, one merchant key in two cities, a
NULL in each of gender, card type, time, merchant key and amount, a
refund, a leap day, a quarter boundary and a tie in customer spend.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from table_checks import rows_equal
from starmart.operators import star as st
from starmart.operators.summary import StarView
from starmart.plans import reports as rep
from starmart.schema import FLAT_SCHEMA


def T(s):
    return datetime.strptime(s, "%Y-%m-%d %H:%M:%S") if s else None


ROWS = [
    (1, "Ann", 30, "F", "0001", "Visa", "Credit", T("2019-01-15 10:00:00"), 100.00, 1, "Chip", 10, "Alton"),
    (1, "Ann", 31, "F", "0001", "Visa", "Credit", T("2020-02-29 23:59:59"), 50.00, 2, "Online", 20, "Brig"),
    (2, "Bob", 45, "M", "0002", "Amex", "Debit", T("2019-03-31 23:59:59"), 20.25, 1, "Chip", 10, "Corry"),
    (2, "Bob", 45, "M", "0002", "Amex", "Debit", T("2019-04-01 00:00:00"), -5.25, 2, "Online", 20, "Brig"),
    (3, "Cy", 52, None, "0003", "Visa", None, T("2019-12-31 12:00:00"), 15.00, 1, "Chip", 20, "Brig"),
    (4, "Dee", 28, "F", "0004", "Visa", "Debit", None, 7.00, 1, "Chip", None, "Dunn"),
    (5, "Eli", 39, "M", "0005", "Amex", "Debit", T("2019-01-20 08:00:00"), None, 1, "Chip", 20, "Brig"),
]


@pytest.fixture(scope="module")
def flat(spark):
    return spark.createDataFrame(ROWS, FLAT_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def view(flat):
    return StarView.from_flat(flat)


def check(df, expected):
    ok, why = rows_equal([tuple(r) for r in df.collect()], expected)
    assert ok, why


def test_total_by_city_counts_fan_out(view):
    check(rep.total_by_city(view), [("Alton", 120.25), ("Corry", 120.25), ("Brig", 59.75), (None, 7.0)])


def test_total_by_year_gender(view):
    check(rep.total_by_year_gender(view),
          [(2020, "F", 100.0), (2019, None, 15.0), (2019, "F", 200.0), (2019, "M", 15.0), (None, "F", 7.0)])


def test_total_by_card_brand_type(view):
    check(rep.total_by_card_brand_type(view),
          [(None, None, 1, 15.0), ("Amex", "Debit", 3, 15.0), ("Visa", "Credit", 2, 150.0), ("Visa", "Debit", 1, 7.0)])


def test_quarterly(view):
    check(rep.quarterly_by_trans_type(view, 2019), [(1, "Chip", 120.25), (2, "Online", -5.25), (4, "Chip", 15.0)])


def test_monthly_trends(view):
    check(rep.monthly_trends(view), [
        (2019, 1, "January", 2, 100.0, 100.0), (2019, 3, "March", 1, 20.25, 20.25),
        (2019, 4, "April", 1, -5.25, -5.25), (2019, 12, "December", 1, 15.0, 15.0),
        (2020, 2, "February", 1, 50.0, 50.0),
    ])


def test_customer_value_deciles(view):
    check(rep.customer_value_deciles(view, rows_per_bucket=2),
          [(1, 1, 2, 150.0), (2, 1, 2, 15.0), (3, 1, 1, 15.0), (4, 1, 1, 7.0), (5, 1, 1, None)])


def test_cube(view):
    rows = rep.transaction_cube(view, with_grouping_id=True).collect()
    assert len(rows) == 28
    grand = [r for r in rows if r.grouping_id == 7]
    assert [r.NumTransactions for r in grand] == [9]
    assert len([r for r in rows if (r.year, r.card_brand, r.gender) == (None, None, None)]) == 5
    for gid in range(8):
        assert sum(r.NumTransactions for r in rows if r.grouping_id == gid) == 9


def test_star_sizes(flat):
    star = st.build_star(flat, rows_per_bucket=2)
    counts = {r.table_name: r.row_count for r in st.dimension_counts(flat).collect()}
    assert counts == {name: table.count() for name, table in star.dimensions().items()}
    assert counts == {"DimCustomers": 6, "DimTransTypes": 2, "DimMerchants": 4, "DimCards": 5, "DimDate": 7}
    fact = star.fact.collect()
    assert len(fact) == 7 and sorted(r.tid for r in fact) == list(range(1, 8))
    cid_of = {r.tid: r.cid for r in fact}
    assert sum(1 for v in cid_of.values() if v is None) == 1


def test_strict_build_fails_on_conflicts(flat):
    with pytest.raises(ValueError):
        st.build_star(flat, on_conflict="error")
