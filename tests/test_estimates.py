"""Approximate and model-based queries checked against exact answers and error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from table_checks import data_root, duck
from starmart.operators import forecast as fc
from starmart.plans import estimates as eq
from starmart.sources.tables import read_transactions


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return str(data_root() / request.param)


def test_distinct_customers_within_bound(spark, folder):
    exact = dict(duck(folder).execute("""
        WITH dm AS (SELECT DISTINCT mcc, merchant_city FROM card_transactions)
        SELECT d.merchant_city, count(DISTINCT t.pid)
        FROM card_transactions t LEFT JOIN dm d ON t.mcc = d.mcc GROUP BY d.merchant_city""").fetchall())
    got = {r.merchant_city: r.approx_customers for r in eq.approx_distinct_customers_by_city(spark, folder).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        if n < 100:
            assert got[city] == n, city
        else:
            assert abs(got[city] - n) <= 0.08 * n, city


def test_quantile_positions_within_bound(spark, folder):
    con = duck(folder)
    got = eq.approx_amount_quantiles_by_month(spark, folder).collect()
    assert got
    for r in got:
        amounts = sorted(a for (a,) in con.execute(
            "SELECT amount FROM card_transactions WHERE tdate IS NOT NULL AND amount IS NOT NULL "
            "AND year(tdate) = ? AND month(tdate) = ?", [r.year, r.month]).fetchall())
        n = len(amounts)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            pos = math.ceil(q * n)
            lo = sum(1 for a in amounts if a < v) + 1
            hi = sum(1 for a in amounts if a <= v)
            assert lo <= pos + 0.001 * n and hi >= pos - 0.001 * n, (r.year, r.month, q)


def test_approximate_deciles_sizes_within_bound(spark, folder):
    exact = duck(folder).execute("""
        WITH c AS (SELECT pid, sum(CAST(amount AS DECIMAL(18,4))) v, count(*) n FROM card_transactions GROUP BY pid)
        SELECT ntile(10) OVER (ORDER BY v DESC, pid) d, n FROM c WHERE v IS NOT NULL""").fetchall()
    n_cust = len(exact)
    sizes = {}
    for d, _ in exact:
        sizes[d] = sizes.get(d, 0) + 1
    got = eq.approx_customer_deciles(spark, folder).collect()
    assert sum(r.NumCustomers for r in got) == n_cust
    assert sum(r.TotalTransactions for r in got) == sum(n for _, n in exact)
    for r in got:
        assert abs(r.NumCustomers - sizes.get(r.Decile, 0)) <= 0.02 * n_cust + 1


def test_sampled_trends_within_bound(spark, folder):
    exact = {(y, m): (n, s or 0.0, q or 0.0) for y, m, n, s, q in duck(folder).execute("""
        SELECT year(tdate), month(tdate), count(*), sum(amount), sum(amount * amount)
        FROM card_transactions WHERE tdate IS NOT NULL GROUP BY 1, 2""").fetchall()}
    got = eq.sampled_monthly_trends(spark, folder).collect()
    assert got
    for r in got:
        n, s, q = exact[(r.year, r.month)]
        assert abs(r.est_transactions - n) <= 15 * math.sqrt(n)
        assert abs(r.est_value - s) <= 15 * math.sqrt(q) + 1e-6
    again = {(r.year, r.month, r.est_transactions) for r in eq.sampled_monthly_trends(spark, folder).collect()}
    assert again == {(r.year, r.month, r.est_transactions) for r in got}


def test_heavy_hitters_within_bound(spark, folder):
    counts = dict(duck(folder).execute(
        "SELECT mcc, count(*) FROM card_transactions WHERE mcc IS NOT NULL GROUP BY mcc").fetchall())
    n = sum(counts.values())
    got = {r.mcc: r.est_records for r in eq.approx_top_merchants(spark, folder).collect()}
    for mcc, c in counts.items():
        if c > 0.02 * n:
            assert mcc in got
        if c < 0.01 * n:
            assert mcc not in got
    for mcc, est in got.items():
        assert abs(est - counts[mcc]) <= 0.005 * n


def test_forecast_beats_flat_mean_on_held_out_year(spark, folder):
    flat = read_transactions(spark, folder)
    monthly = fc.monthly_totals(flat)
    train = monthly.where(F.col("year") < 2021)
    actual = {(r.year, r.month): r.value for r in monthly.where(F.col("year") == 2021).collect()}
    pred = {(r.year, r.month): r.forecast_value for r in fc.forecast(train, 12).collect()}
    assert set(pred) == set(actual)
    mean = sum(r.value for r in train.collect()) / train.count()
    err_model = sum(abs(pred[k] - v) / abs(v) for k, v in actual.items()) / len(actual)
    err_flat = sum(abs(mean - v) / abs(v) for v in actual.values()) / len(actual)
    assert err_model < err_flat
    assert err_model < 0.25


def test_forecast_query_shape(spark, folder):
    out = eq.seasonal_trend_forecast(spark, folder).collect()
    assert len(out) == 12
    assert [(r.year, r.month) for r in out] == sorted((r.year, r.month) for r in out)
    assert all(r.forecast_value > 0 for r in out)


def test_misra_gries_keeps_its_error_bound_when_counters_overflow(spark):
    from starmart.operators.approx import heavy_hitters

    # Made-up keys: key 1 holds 30 %, key 2 holds 20 %, 300 light keys share the rest.
    keys = [1] * 3000 + [2] * 2000 + [100 + i % 300 for i in range(5000)]
    df = spark.createDataFrame([(k,) for k in keys], "key int").repartition(4)
    n, k = len(keys), 10
    got = {r.key: r.est_records for r in heavy_hitters(df, "key", support=0.15, k=k).collect()}
    assert set(got) == {1, 2}
    assert abs(got[1] - 3000) <= n / (k + 1) and abs(got[2] - 2000) <= n / (k + 1)
