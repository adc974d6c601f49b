"""Approximate aggregates within their stated error, and the regression
against a direct least-squares solve."""

import numpy as np
from pyspark.sql import functions as F

from tillroll.operators import analytics
from tillroll.plans import jobs


def test_distinct_pairs_within_five_percent(spark, feed_dir):
    staged = jobs.stage_sales(spark, feed_dir)
    approx = {r.sales_date: r.approx_pairs
              for r in analytics.approx_distinct_pairs_by_week(staged).collect()}
    exact = {r.sales_date: r.n for r in staged.where(F.col("sales_date").isNotNull())
             .groupBy("sales_date").agg(F.count_distinct("store_id", "dept_id").alias("n"))
             .collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_quantiles_rank_condition(spark, feed_dir):
    rpt = jobs.reporting_dataset(spark, feed_dir)
    got = {r.store_type: (r.p50, r.p90, r.p99) for r in analytics.approx_sales_quantiles(rpt).collect()}
    values = {}
    for r in rpt.where("store_type IS NOT NULL AND weekly_sales IS NOT NULL").select(
            "store_type", "weekly_sales").collect():
        values.setdefault(r.store_type, []).append(float(r.weekly_sales))
    assert got.keys() == values.keys()
    for t, vs in values.items():
        vs = sorted(vs)
        n = len(vs)
        for q, v in zip((0.5, 0.9, 0.99), got[t]):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1
        assert got[t][0] <= got[t][1] <= got[t][2]


def test_top_departments_bounds(spark, feed_dir):
    rpt = jobs.reporting_dataset(spark, feed_dir)
    got = {r.dept_id: r.est_share for r in analytics.top_departments(rpt, 0.03).collect()}
    pos = rpt.where("dept_id IS NOT NULL AND weekly_sales > 0")
    total = float(pos.agg(F.sum("weekly_sales")).first()[0])
    exact = {r.dept_id: float(r.s) / total
             for r in pos.groupBy("dept_id").agg(F.sum("weekly_sales").alias("s")).collect()}
    for d, share in exact.items():
        if share >= 0.03:
            assert d in got
        if share < 0.025:
            assert d not in got
    for d, est in got.items():
        assert abs(est - exact[d]) <= 0.005


def test_regression_matches_least_squares(spark, feed_dir):
    rpt = jobs.reporting_dataset(spark, feed_dir)
    got = {(r.store_type, r.term): r.coefficient
           for r in analytics.factor_sales_regression(rpt).collect()}
    pdf = rpt.select("store_type", "weekly_sales", *analytics.FACTORS).dropna().toPandas()
    for t, g in pdf.groupby("store_type"):
        x = np.column_stack([np.ones(len(g))] + [g[f].astype(float) for f in analytics.FACTORS])
        b = np.linalg.lstsq(x, g["weekly_sales"].astype(float), rcond=None)[0]
        mine = [got[(t, term)] for term in ["intercept"] + analytics.FACTORS]
        if len(g) >= 5 and np.linalg.matrix_rank(x) == x.shape[1]:
            assert np.allclose(mine, b, rtol=1e-6, atol=1e-6)


def test_regression_null_when_not_unique(spark):
    # Made-up observations for the test: fuel price is constant, so the fit
    # is not unique; a second type has too few rows.
    rows = [("A", 100.0 + i, 3.0, 50.0 + i, 200.0 + i * i, 5.0 + (i % 3)) for i in range(10)]
    rows += [("B", 1.0, 1.0, 2.0, 3.0, 4.0), ("B", 2.0, 2.0, 3.0, 5.0, 7.0)]
    df = spark.createDataFrame(rows, "store_type string, weekly_sales double, fuel_price double, "
                                     "temperature double, cpi double, unemployment double")
    out = analytics.factor_sales_regression(df).collect()
    assert all(r.coefficient is None for r in out)
    assert {(r.store_type, r.n) for r in out} == {("A", 10), ("B", 2)}
