"""One refresh of the sales dashboard for a filter selection.

The filtered detail dataset is written once, so the joins behind it run once
per refresh; one pass over it by grouping sets gives the groups of all charts.
Option lists and the SCD panel ignore the filters, as on the page.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.operators.joins import attach_totals
from tillroll.operators.ordering import number_rows
from tillroll.plans.marts import MartTables
from tillroll.session import fresh_folder


def _points(name: str, df: DataFrame, label: str, series: str | None = None, value: str | None = None,
            order: Column | None = None) -> DataFrame:
    """A panel's rows as text label, text series and value, with the number that orders them."""
    text = lambda column: (F.col(column) if column else F.lit(None)).cast("string")
    return df.select(F.lit(name).alias("panel"), (F.lit(0) if order is None else order).cast("bigint").alias("_order"),
                     text(label).alias("label"), text(series).alias("series"),
                     (F.col(value) if value else F.lit(None)).cast("double").alias("value"))


def _numbers(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of a one-row panel as rows."""
    cells = [F.struct(F.lit(k).alias("_k"), F.lit(c).alias("label"), F.col(c).cast("double").alias("value"))
             for k, c in enumerate(columns)]
    return _points(name, df.select(F.inline(F.array(*cells))), "label", None, "value", F.col("_k"))


@dataclass(frozen=True)
class DashboardRefresh:
    """``panels``: all aggregated panels as rows; ``datasets``: folders of the points of the factor charts and of the version history."""
    panels: DataFrame
    datasets: dict[str, str]


def refresh_dashboard(spark: SparkSession, marts: MartTables, store_id=None, dept_id=None, is_holiday=None,
                      store_size=None, folder: str | None = None) -> DashboardRefresh:
    """Every aggregated panel as rows (panel, row_no, label, series, value), and the unaggregated ones as Parquet.

    The latter lie below ``folder`` (by default a new one in the work folder),
    each under its name.  A selection without rows gives the option lists only.
    """
    folder = folder or fresh_folder(spark, "dashboard")
    fact, store_dim = marts.fact(), marts.store_dim.read()
    reports.filter_report(reports.reporting_dataset(fact, marts.date_dim.read(), store_dim), store_id=store_id,
                          dept_id=dept_id, is_holiday=is_holiday, store_size=store_size).write.parquet(f"{folder}/detail")
    rpt = spark.read.parquet(f"{folder}/detail")
    datasets = {f"sales_vs_{factor}": reports.factor_points(rpt, factor, series)
                for factor, series in (("fuel_price", "store_type"), ("temperature", "year"), ("cpi", "store_type"),
                                       ("unemployment", "store_type"))} | {"fact_history": reports.fact_history(marts.pair_versions(1, 1), 1, 1)}
    for name, rows in datasets.items():
        rows.write.parquet(f"{folder}/{name}")

    id_order = lambda column: F.coalesce(F.col(column), F.lit(2**63 - 1))
    panels = [_points("store_options", reports.store_options(fact), "store_id", order=id_order("store_id")),
              _points("dept_options", reports.dept_options(fact), "dept_id", order=id_order("dept_id")),
              _points("store_size_options", reports.store_size_options(store_dim), "store_size", order=F.col("store_size"))]
    if not rpt.isEmpty():
        reports.chart_totals(rpt).write.parquet(f"{folder}/charts")
        charts = spark.read.parquet(f"{folder}/charts")
        of = lambda name: charts.where(F.col("chart") == name)
        chart = lambda name, label, series=None, order=None, value="weekly_sales": _points(name, of(name), label, series, value, order)
        largest_first, by_date = -F.col("weekly_sales"), F.unix_date("store_date")
        groups = charts.agg(F.count_if(F.col("chart") == "sales_by_store").alias("num_stores"),
                            F.count_if(F.col("chart") == "sales_by_dept").alias("num_departments"))
        kpis = attach_totals(of("total").select(F.col("weekly_sales").alias("total_sales"), "avg_sales"), groups)
        marks = of("sales_by_store_type").select("store_type", F.inline(F.array(*(
            F.struct(F.lit(m).alias("markdown"), F.col(m).alias("mean_sales"), F.col(f"n_{m}").alias("n")) for m in reports.MARKDOWNS))))
        panels += [
            _numbers("kpis", kpis, ["total_sales", "avg_sales", "num_stores", "num_departments"]),
            chart("sales_trend", "store_date", "is_holiday_label", by_date),
            chart("sales_by_store", "store_id", order=largest_first),
            chart("sales_by_dept", "dept_id", order=largest_first),
            chart("sales_by_holiday", "is_holiday_label"),
            chart("sales_by_store_type", "store_type"),
            chart("sales_by_year", "year", order=F.col("year")),
            chart("sales_by_month", "month_num", "month_name", F.col("month_num")),
            chart("sales_by_date", "store_date", order=by_date),
            chart("sales_by_type_month", "year_month", "store_type"),
            chart("fuel_by_year_type", "year", "store_type", F.col("year"), "fuel_price"),
            chart("sales_by_store_size", "store_size", "store_type", F.col("store_size")),
            _numbers("scd_summary", reports.scd_summary(fact, store_dim),
                     ["store_dim_rows", "current_fact_rows", "historical_fact_rows"]),
            _points("markdown_impact", marks.where("n > 0"), "markdown", "store_type", "mean_sales")]
    order = [F.col("_order"), F.col("label").asc_nulls_last(), F.col("series").asc_nulls_last()]
    rows = number_rows(reduce(DataFrame.unionByName, panels), ["panel"], order).select(
        "panel", F.col("row_no").cast("int"), "label", "series", "value")
    return DashboardRefresh(rows, {name: f"{folder}/{name}" for name in datasets})
