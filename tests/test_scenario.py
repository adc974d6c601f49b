"""A hand-sized history of three runs with values worked out by hand."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import analytics, reports
from tillroll.operators.quality import check_scd2_integrity
from tillroll.plans.marts import MartTables, refresh_marts
from tillroll.session import fresh_folder
from tillroll.sources.tables import RawFeeds

# Made-up feeds for the test, small enough to work every result out by hand.
SALES = [  # load, file, store, dept, date, sales, flag
    (1, "a.csv", "1", "1", "2010-02-05", "100.50", "FALSE"),
    (1, "a.csv", "1", "1", "2010-02-12", "200.49", "true"),
    (1, "b.csv", "01", "1", "2010-02-12", "250", "TRUE"),
    (1, "a.csv", "1", "2", "2010-02-05", "-2.50", " TRUE"),
    (1, "a.csv", "2", "1", "2010-02-05", "NA", None),
    (1, "a.csv", "3", "1", "2011-03-04", "1000", "FALSE"),
    (2, "a.csv", "1", "1", "2010-02-12", "300", "TRUE"),
    (2, "a.csv", "1", "2", "2010-02-05", "-3.40", "FALSE"),
    (2, "a.csv", "2", "1", "2010-02-12", "400", "TRUE"),
]
STORES = [(1, "1", " A ", "150000"), (1, "2", "B", "90000"), (1, "4", "C", "NA"),
          (2, "2", "A", "95000")]
FEATURES = [("1", "2010-02-05", "2.50", "42.3", "8.1", "211.0000001", "NA", "FALSE"),
            ("1", "2010-02-12", "2.60", "38.5", "8.1", "211.25", "500.25", "TRUE"),
            ("2", "2010-02-05", "3.00", "-4.0", "NA", "NA", "NA", "FALSE")]


def _ts(load):
    return dt.datetime(2024, 1, load)


def feeds(spark, loads, adjust):
    sales = spark.createDataFrame(
        [(s, d, day, v, f, (f"load{load}_" + name), _ts(load))
         for (load, name, s, d, day, v, f) in SALES if load in loads], schemas.SALES_RAW)
    stores = spark.createDataFrame([(s, t, z, f"load{load}_stores.csv", _ts(load))
                                    for (load, s, t, z) in STORES if load in loads],
                                   schemas.STORES_RAW)
    feats = spark.createDataFrame(
        [(s, day, temp, fuel, "NA", "NA", "NA", "NA", md1, cpi, unemp, flag, "features.csv", _ts(1))
         for (s, day, fuel, temp, unemp, cpi, md1, flag) in FEATURES], schemas.FEATURES_RAW)
    adjustments = spark.createDataFrame(
        [(1, 1, 1, dt.date(2010, 2, 5), decimal.Decimal(2000), "made up for the test")] if adjust else [],
        schemas.ADJUSTMENTS)
    return RawFeeds(sales, stores, feats, adjustments)


def summary(marts):
    fact = marts.fact()
    rpt = reports.reporting_dataset(fact, marts.date_dim.read(), marts.store_dim.read())
    k = reports.kpis(rpt).first()
    by_type = {r.store_type: r.weekly_sales for r in reports.sales_by_store_type(rpt).collect()}
    hol = {r.is_holiday_label: r.weekly_sales for r in reports.sales_by_holiday(rpt).collect()}
    fuel = {(r.year, r.store_type): r.fuel_price for r in reports.fuel_by_year_type(rpt).collect()}
    counts = fact.groupBy().agg(F.count_if("is_current").alias("c"),
                                F.count_if(~F.col("is_current")).alias("h")).first()
    return dict(dates=marts.date_dim.read().count(), stores=marts.store_dim.read().count(),
                current=counts.c, closed=counts.h, total=k.total_sales, mean=k.avg_sales,
                n_stores=k.num_stores, n_depts=k.num_departments, by_type=by_type, holiday=hol,
                fuel=fuel)


@pytest.fixture(scope="module")
def three_runs(spark):
    marts = MartTables.at(spark, fresh_folder(spark, "scenario"))
    out = []
    refresh_marts(spark, feeds(spark, {1}, False), marts, "2024-02-01 00:00:00")
    out.append((summary(marts), marts.fact().collect()))
    refresh_marts(spark, feeds(spark, {1, 2}, True), marts, "2024-02-02 00:00:00")
    out.append((summary(marts), marts.fact().collect()))
    refresh_marts(spark, feeds(spark, {1, 2}, True), marts, "2024-02-03 00:00:00")
    out.append((summary(marts), marts.fact().collect()))
    return marts, out


def test_first_run(three_runs):
    s = three_runs[1][0][0]
    assert (s["dates"], s["stores"], s["current"], s["closed"]) == (3, 4, 5, 0)
    assert s["total"] == 1348 and s["mean"] == pytest.approx(337.0)
    assert (s["n_stores"], s["n_depts"]) == (3, 2)
    assert s["holiday"] == {"Holiday": 250, "Non-Holiday": 1098}
    assert s["by_type"] == {"A": 348, "B": 0}
    assert s["fuel"][(2010, "A")] == pytest.approx(2.5333333333)


@pytest.mark.parametrize("run", [1, 2])
def test_later_runs(three_runs, run):
    s = three_runs[1][run][0]
    assert (s["dates"], s["stores"], s["current"], s["closed"]) == (3, 4, 6, 2)
    assert s["total"] == 3798 and s["mean"] == pytest.approx(759.6)
    assert s["holiday"] == {"Holiday": 700, "Non-Holiday": 3098}
    assert s["by_type"] == {"A": 2798}
    assert s["fuel"][(2010, "A")] == pytest.approx(2.65)


def test_rerun_changes_nothing(three_runs):
    second = sorted(map(tuple, three_runs[1][1][1]), key=repr)
    third = sorted(map(tuple, three_runs[1][2][1]), key=repr)
    assert second == third


def test_integrity(three_runs):
    marts = three_runs[0]
    assert {r.rule: r.violations for r in check_scd2_integrity(marts.fact()).collect()} == {
        "one_current_per_key": 0, "unique_row_id": 0, "open_iff_current": 0,
        "end_after_start": 0, "chained": 0}


def test_change_log(three_runs):
    from tillroll.operators.history import version_change_log
    rows = {(r.store_id, r.dept_id, r.date_id): (r.old_sales, r.new_sales, r.sales_changed)
            for r in version_change_log(three_runs[0].fact()).collect()}
    assert rows[(1, 1, 20100212)] == (250, 300, True)
    assert rows[(1, 1, 20100205)] == (101, 2101, True)


def test_store_changes_are_type1(spark):
    raw = feeds(spark, {1, 2}, False).stores
    rows = [tuple(r) for r in analytics.store_attribute_changes(raw).collect()]
    assert rows == [(2, _ts(2), "B", "A", 90000, 95000)]


def _one_run(spark, sales_rows, guard=False, marts=None, run_ts="2024-02-01 00:00:00"):
    base = feeds(spark, {1}, False)
    sales = spark.createDataFrame(sales_rows, schemas.SALES_RAW)
    marts = marts or MartTables.at(spark, fresh_folder(spark, "fault"))
    result = refresh_marts(spark, RawFeeds(sales, base.stores, base.features, base.adjustments),
                           marts, run_ts, guard_duplicate_keys=guard)
    return marts, result


def _load1_sales(extra=(), drop_store=None):
    rows = [(s, d, day, v, f, "load1_" + name, _ts(1))
            for (load, name, s, d, day, v, f) in SALES if load == 1 and s != drop_store]
    return rows + list(extra)


def test_unparseable_store_id_is_reported_and_inserted_each_run(spark):
    extra = [("x", "1", "2010-02-05", "5", "FALSE", "load1_c.csv", _ts(1))]
    marts, result = _one_run(spark, _load1_sales(extra))
    failed = {(c["table_name"], c["column_name"]): c["failures"] for c in result.failed_checks}
    assert failed == {("store_dim", "store_id"): 1, ("sales_fact", "store_id"): 1}
    _, _ = _one_run(spark, _load1_sales(extra), marts=marts, run_ts="2024-02-02 00:00:00")
    nulls = marts.fact().where("store_id IS NULL").collect()
    assert len(nulls) == 2 and all(r.fact_row_id is None and r.is_current for r in nulls)


def test_null_date_reaches_the_date_dimension_but_not_the_fact(spark):
    extra = [("1", "3", None, "5", "FALSE", "load1_c.csv", _ts(1))]
    marts, result = _one_run(spark, _load1_sales(extra))
    assert marts.date_dim.read().where("store_date IS NULL").count() == 1
    assert marts.fact().where("store_id = 1 AND dept_id = 3").count() == 0
    failed = {(c["table_name"], c["column_name"]) for c in result.failed_checks}
    assert failed == {("date_dim", "date_id"), ("date_dim", "store_date")}


def test_conflicting_flags_double_the_date_unless_guarded(spark):
    rows = [r if not (r[0] == "2" and r[2] == "2010-02-05") else r[:4] + ("TRUE",) + r[5:]
            for r in _load1_sales()]
    marts, result = _one_run(spark, rows)
    assert marts.date_dim.read().count() == 4
    assert {(c["table_name"], c["test"]) for c in result.failed_checks} == {("date_dim", "unique")}
    from tillroll.plans.marts import DuplicateFactKeys
    with pytest.raises(DuplicateFactKeys):
        _one_run(spark, rows, guard=True)


def test_vanished_key_stays_current_but_leaves_the_reports(spark):
    marts, _ = _one_run(spark, _load1_sales())
    _one_run(spark, _load1_sales(drop_store="3"), marts=marts, run_ts="2024-02-02 00:00:00")
    fact = marts.fact()
    assert fact.where("store_id = 3 AND is_current").count() == 1
    rpt = reports.reporting_dataset(fact, marts.date_dim.read(), marts.store_dim.read())
    assert rpt.where("store_id = 3").count() == 0
    assert reports.scd_summary(fact, marts.store_dim.read()).first().current_fact_rows == 5
