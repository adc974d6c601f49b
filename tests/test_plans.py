"""Plan shape: filters reach the scan, columns are pruned, no Python runs."""

from tillroll.operators import reports
from tillroll.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_fact_scan(spark, feed_dir):
    text = plan_text(jobs.filter_report(spark, feed_dir))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    fact = [line for line in scans if "weekly_sales" in line]
    assert fact and all("EqualTo(store_id,1)" in line for line in fact)
    assert all("PartitionFilters: [isnotnull(is_current" in line for line in fact)
    dates = [line for line in scans if "store_date" in line]
    assert dates and all("EqualTo(is_holiday,true)" in line for line in dates)


def test_report_reads_only_needed_columns(spark, feed_dir):
    text = plan_text(jobs.sales_by_store(spark, feed_dir))
    fact_scans = [line for line in text.splitlines() if "ReadSchema" in line and "date_id" in line
                  and "weekly_sales" in line]
    assert fact_scans
    for line in fact_scans:
        assert "markdown1" not in line and "record_hash" not in line


def test_no_python_in_any_registered_plan(spark, feed_dir):
    for name in ["stage_sales", "build_marts_incremental", "reporting_dataset", "kpis",
                 "sales_rollup", "factor_sales_regression", "factor_correlation",
                 "sales_anomalies", "rolling_sales_4wk", "store_attribute_changes"]:
        text = plan_text(getattr(jobs, name)(spark, feed_dir))
        assert not any(node in text for node in PYTHON_NODES), name


def test_has_rows_reads_at_most_one_row(spark, feed_dir):
    rpt = jobs.reporting_dataset(spark, feed_dir)
    assert "limit" in plan_text(reports.has_rows(rpt)).lower()


def _sorted(values, reverse=False):
    present = [v for v in values if v is not None]
    return present == sorted(present, reverse=reverse)


def test_reports_come_back_in_their_order(spark, feed_dir):
    assert _sorted([r.weekly_sales for r in jobs.sales_by_store(spark, feed_dir).collect()], True)
    assert _sorted([r.weekly_sales for r in jobs.sales_by_dept(spark, feed_dir).collect()], True)
    for name, col in [("sales_trend", "store_date"), ("sales_by_date", "store_date"),
                      ("sales_by_year", "year"), ("sales_by_month", "month_num"),
                      ("sales_by_type_month", "year_month"), ("fuel_by_year_type", "year"),
                      ("sales_by_store_size", "store_size"), ("store_size_options", "store_size")]:
        assert _sorted([r[col] for r in getattr(jobs, name)(spark, feed_dir).collect()]), name
    dates = [r.store_date for r in jobs.ordered_report(spark, feed_dir).collect()]
    first_null = next((i for i, d in enumerate(dates) if d is None), len(dates))
    assert all(d is None for d in dates[first_null:]) and _sorted(dates[:first_null])
    stores = [r.store_id for r in jobs.store_options(spark, feed_dir).collect()]
    assert _sorted(stores) and (None not in stores or stores[-1] is None)
