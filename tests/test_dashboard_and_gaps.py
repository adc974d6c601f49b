"""Gaps, delayed factor effects, layer counts, row numbers, dashboard rows and storage clean-up, with made-up values."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from tillroll.operators import analytics
from tillroll.operators.ordering import number_rows
from tillroll.plans import jobs
from tillroll.session import fresh_folder
from tillroll.sources.snapshot import SnapshotTable


def _day(week):
    return dt.date(2021, 1, 1) + dt.timedelta(weeks=week)


def test_gaps_between_a_departments_weeks(spark):
    rows = [(1, 1, 0, 5), (1, 1, 3, None), (1, 1, 4, 5), (1, 1, 6, 5), (2, 1, 1, 5), (2, 1, 2, 5), (2, 1, 5, 5), (None, 1, 9, 5)]
    sales = spark.createDataFrame([(s, d, _day(w), v) for s, d, w, v in rows],
                                  "store_id long, dept_id long, sales_date date, weekly_sales long")
    got = {tuple(r) for r in analytics.missing_sales_weeks(sales).collect()}
    assert got == {(1, 1, _day(1), _day(2), 2), (1, 1, _day(5), _day(5), 1), (2, 1, _day(3), _day(4), 2)}


def test_factor_of_earlier_weeks(spark):
    fuel = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0]
    features = spark.createDataFrame([(1, _day(w), x, None, 1.0, None) for w, x in enumerate(fuel)],
                                     "store_id long, sales_date date, fuel_price double, temperature double, cpi double, unemployment double")
    rpt = spark.createDataFrame([(1, _day(w + 2), int(10 * x), "A") for w, x in enumerate(fuel)],
                                "store_id long, store_date date, weekly_sales long, store_type string")
    got = {(r.factor, r.lag_weeks): (r.n, r.pearson_r) for r in analytics.factor_lag_effects(rpt, features).collect()}
    assert len(got) == 16
    assert got["fuel_price", 2] == (7, pytest.approx(1.0))
    assert got["fuel_price", 1][0] == 6 and got["fuel_price", 1][1] < 0.9
    assert got["temperature", 2] == (0, None) and got["cpi", 2] == (7, None)


def test_departments_are_summed_before_they_meet_factors(spark):
    fuel, sales = [3.0, 1.0, 4.0, 1.0, 5.0], [[1, 7], [2, 2], [None, 6], [5, 3], [8, 9]]
    features = spark.createDataFrame([(1, _day(w), x, None, 1.0, None) for w, x in enumerate(fuel)],
                                     "store_id long, sales_date date, fuel_price double, temperature double, cpi double, unemployment double")
    rpt = spark.createDataFrame([(1, _day(w + 1), y, "A") for w, week in enumerate(sales) for y in week],
                                "store_id long, store_date date, weekly_sales long, store_type string")
    effects = analytics.factor_lag_effects(rpt, features)
    pairs = [(x, y) for x, week in zip(fuel, sales, strict=True) for y in week if y is not None]
    got = {(r.factor, r.lag_weeks): (r.n, r.pearson_r) for r in effects.collect()}
    assert got["fuel_price", 1] == (9, pytest.approx(statistics.correlation(*zip(*pairs, strict=True))))
    joined = effects._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1]
    assert "sum(" in joined


def test_row_numbers_of_a_group_over_several_partitions(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 == 0, None).otherwise(F.col("id") % 2).alias("k"), "id")
    got = number_rows(rows, ["k"], [F.col("id").desc()]).collect()
    for key in (None, 0, 1):
        ids = [r.id for r in sorted((r for r in got if r.k == key), key=lambda r: r.row_no)]
        assert ids == sorted(ids, reverse=True)
        assert sorted(r.row_no for r in got if r.k == key) == list(range(1, len(ids) + 1))


def test_layers_add_up(spark, odd_dir):
    rows = jobs.reconcile_sales_layers(spark, odd_dir).collect()
    raw = spark.read.parquet(f"{odd_dir}/dept_sales_raw.parquet").count()
    assert sum(r.raw_rows for r in rows) == raw
    assert all(r.staged_rows <= r.raw_rows for r in rows)


def test_dashboard_rows_equal_the_reports(spark, feed_dir):
    rows = jobs.dashboard_data(spark, feed_dir).collect()
    panel = lambda name: [(r.label, r.value) for r in sorted((r for r in rows if r.panel == name), key=lambda r: r.row_no)]
    assert len({r.panel for r in rows}) == 17
    assert panel("sales_by_store") == [(str(r.store_id), r.weekly_sales) for r in jobs.sales_by_store(spark, feed_dir).collect()]
    assert panel("sales_by_date") == [(str(r.store_date), r.weekly_sales) for r in jobs.sales_by_date(spark, feed_dir).collect()]
    assert panel("store_options") == [(str(r[0]) if r[0] is not None else None, None) for r in jobs.store_options(spark, feed_dir).collect()]
    assert [x for x, _ in panel("kpis")] == ["total_sales", "avg_sales", "num_stores", "num_departments"]


def test_charts_of_one_pass_equal_their_reports(spark, odd_dir):
    from tillroll.operators import reports
    rpt = jobs.reporting_dataset(spark, odd_dir)
    charts = reports.chart_totals(rpt).collect()
    for name, keys in reports.CHART_KEYS.items():
        if name == "total":
            continue
        value = "fuel_price" if name == "fuel_by_year_type" else "weekly_sales"
        want = {tuple(r[k] for k in keys): r[value] for r in getattr(reports, name)(rpt).collect()}
        assert {tuple(r[k] for k in keys): r[value] for r in charts if r.chart == name} == want


def test_a_refresh_tells_where_points_and_history_are(spark, feed_dir):
    from tillroll.plans import replay
    from tillroll.plans.dashboard import refresh_dashboard
    found = refresh_dashboard(spark, replay.marts_after_two_runs(spark, feed_dir), store_id=1)
    assert spark.read.parquet(found.datasets["fact_history"]).count() == jobs.fact_history(spark, feed_dir).count()
    points = jobs.reporting_dataset(spark, feed_dir).where("store_id = 1").count()
    assert {spark.read.parquet(found.datasets[f"sales_vs_{x}"]).count() for x in ("fuel_price", "temperature", "cpi", "unemployment")} == {points}


def test_reclaim_keeps_what_is_published_and_what_others_wrote(spark):
    root = fresh_folder(spark, "reclaim-test")
    table, other = SnapshotTable(spark, root), SnapshotTable(spark, root)
    foreign = other.write_folder(spark.range(1), "foreign")
    table.overwrite(spark.range(3))
    table.write_folder(spark.range(5), "never-published")
    table.overwrite(spark.range(4))
    assert table.reclaim() > 0 and table.reclaim() == 0
    assert table.read().count() == 4 and table.folder_exists(foreign)
    assert table.unneeded_files() == table.data_files(foreign)
