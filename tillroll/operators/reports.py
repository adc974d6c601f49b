"""Dashboard datasets over the marts.

``rpt`` below is the detail dataset of :func:`reporting_dataset`.  Every
report is a small aggregated DataFrame computed on the executors with partial
aggregation; detail rows are never fetched to the driver.  Sums of sales skip
NULLs and are 0 when every value is NULL; rows with a NULL grouping key are
left out of grouped reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import (calendar_parts, currency_full, currency_short, holiday_label,
                                number_short)
from tillroll.operators.joins import attach_totals
from tillroll.operators.scd2 import current_rows


def total(col: str = "weekly_sales") -> F.Column:
    """Exact sum of sales as ``bigint``; 0 when every value is NULL."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def mean(col) -> F.Column:
    """Mean of the non-NULL values as a double (exact sum / count); NULL when none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def reporting_dataset(fact: DataFrame, date_dim: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Current facts with their date (inner) and store attributes (left, on
    store and department), typed, with calendar parts and holiday label.

    The dimensions are published Parquet tables, so Spark knows their size
    when planning: each is broadcast only below the broadcast threshold, and
    adaptive execution re-checks with the actual size; beyond it the join is
    a sort-merge join.  The date dimension is bounded by the calendar, the
    store dimension by the number of store and department pairs.
    """
    facts = current_rows(fact).select("store_id", "dept_id", "date_id", "weekly_sales",
                                      *schemas.FACT_MEASURES)
    dates = date_dim.select("date_id", "store_date", "is_holiday")
    stores = store_dim.select("store_id", "dept_id", "store_type", "store_size")
    joined = (facts.join(dates, "date_id", "inner")
              .join(stores, ["store_id", "dept_id"], "left"))
    return normalize_report(joined)


def normalize_report(joined: DataFrame) -> DataFrame:
    """Type the joined rows and add calendar parts and the holiday label."""
    parts = calendar_parts("store_date")
    out = joined.select(
        F.col("store_id").cast("bigint"), F.col("dept_id").cast("bigint"),
        F.col("date_id").cast("bigint"), F.col("store_date").cast("date"),
        F.col("is_holiday").cast("boolean"), "weekly_sales",
        *[F.col(m).cast(schemas.MEASURE_TYPE).alias(m) for m in schemas.FACT_MEASURES],
        "store_type", F.col("store_size").cast("bigint"),
        *[v.alias(k) for k, v in parts.items()],
        holiday_label("is_holiday").alias("is_holiday_label"),
    )
    return out.select(*schemas.REPORT_COLUMNS)


def filter_report(rpt: DataFrame, store_id=None, dept_id=None, is_holiday=None,
                  store_size=None) -> DataFrame:
    """AND of equality filters; ``None`` (the "All" choice) leaves one out.

    ``False`` and ``0`` are real filter values.  A NULL never equals a value,
    so a size filter drops rows without a store match.
    """
    for name, value in (("store_id", store_id), ("dept_id", dept_id),
                        ("is_holiday", is_holiday), ("store_size", store_size)):
        if value is not None:
            rpt = rpt.where(F.col(name) == F.lit(value))
    return rpt


def has_rows(rpt: DataFrame) -> DataFrame:
    """One row: whether ``rpt`` has any row (reads at most one)."""
    return rpt.limit(1).agg((F.count("*") > 0).alias("has_rows"))


def report_has_rows(rpt: DataFrame, filter_sets: dict[str, dict]) -> DataFrame:
    """``has_rows`` for several named filter selections, one row each."""
    parts = [has_rows(filter_report(rpt, **filters)).select(
        F.lit(name).alias("filter_set"), "has_rows") for name, filters in filter_sets.items()]
    return reduce(DataFrame.unionByName, parts)


def _options(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct().orderBy(F.col(column).asc_nulls_last())


def store_options(fact: DataFrame) -> DataFrame:
    """Distinct stores of current facts, ascending, NULL last."""
    return _options(current_rows(fact), "store_id")


def dept_options(fact: DataFrame) -> DataFrame:
    """Distinct departments of current facts, ascending, NULL last."""
    return _options(current_rows(fact), "dept_id")


def store_size_options(store_dim: DataFrame) -> DataFrame:
    """Distinct known store sizes, ascending."""
    return store_dim.where(F.col("store_size").isNotNull()).select("store_size").distinct() \
        .orderBy("store_size")


def kpis(rpt: DataFrame) -> DataFrame:
    """Total and mean sales, distinct stores and departments, and labels."""
    agg = rpt.agg(total().alias("total_sales"), mean("weekly_sales").alias("avg_sales"),
                  F.count_distinct("store_id").cast("bigint").alias("num_stores"),
                  F.count_distinct("dept_id").cast("bigint").alias("num_departments"))
    return agg.select("*", currency_short("total_sales").alias("total_label"),
                      currency_short("avg_sales").alias("avg_label"),
                      number_short("num_stores").alias("stores_label"),
                      number_short("num_departments").alias("departments_label"))


def _grouped(rpt: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return rpt.where(cond).groupBy(*keys).agg(total().alias("weekly_sales"))


def sales_trend(rpt: DataFrame) -> DataFrame:
    return _grouped(rpt, ["store_date", "is_holiday_label"]).orderBy("store_date")


def sales_by_store(rpt: DataFrame) -> DataFrame:
    return _grouped(rpt, ["store_id"]).orderBy(F.col("weekly_sales").desc())


def sales_by_dept(rpt: DataFrame) -> DataFrame:
    return _grouped(rpt, ["dept_id"]).orderBy(F.col("weekly_sales").desc())


def sales_by_holiday(rpt: DataFrame) -> DataFrame:
    return _grouped(rpt, ["is_holiday_label"])


def sales_by_store_type(rpt: DataFrame) -> DataFrame:
    """Sales per store type with each type's share of the returned total."""
    grouped = _grouped(rpt, ["store_type"])
    totals = grouped.agg(F.sum("weekly_sales").alias("_all"))
    return (attach_totals(grouped, totals)
            .select("store_type", "weekly_sales",
                    F.try_divide(F.col("weekly_sales").cast("double"),
                                 F.col("_all").cast("double")).alias("share")))


def sales_by_year(rpt: DataFrame) -> DataFrame:
    return _grouped(rpt, ["year"]).orderBy("year")


def sales_by_month(rpt: DataFrame) -> DataFrame:
    """Pooled across years; only observed months appear."""
    return _grouped(rpt, ["month_num", "month_name"]).orderBy("month_num")


def sales_by_date(rpt: DataFrame) -> DataFrame:
    return _grouped(rpt, ["store_date"]).orderBy("store_date")


def sales_by_type_month(rpt: DataFrame) -> DataFrame:
    return _grouped(rpt, ["year_month", "store_type"]).orderBy("year_month")


def fuel_by_year_type(rpt: DataFrame) -> DataFrame:
    """Mean fuel price over fact rows, so weighted by department count."""
    return (rpt.where(F.col("year").isNotNull() & F.col("store_type").isNotNull())
            .groupBy("year", "store_type").agg(mean("fuel_price").alias("fuel_price"))
            .orderBy("year"))


def sales_by_store_size(rpt: DataFrame) -> DataFrame:
    return _grouped(rpt, ["store_size", "store_type"]).orderBy("store_size")


#: Grouping columns of each chart that shows aggregated rows.
CHART_KEYS = {
    "total": (), "sales_trend": ("store_date", "is_holiday_label"), "sales_by_store": ("store_id",), "sales_by_dept": ("dept_id",),
    "sales_by_holiday": ("is_holiday_label",), "sales_by_store_type": ("store_type",), "sales_by_year": ("year",),
    "sales_by_month": ("month_num", "month_name"), "sales_by_date": ("store_date",), "sales_by_type_month": ("year_month", "store_type"),
    "fuel_by_year_type": ("year", "store_type"), "sales_by_store_size": ("store_size", "store_type"),
}
MARKDOWNS = [f"markdown{i}" for i in range(1, 6)]


def chart_totals(rpt: DataFrame) -> DataFrame:
    """The groups of all charts in one pass over the detail rows, by grouping sets.

    ``chart`` names the chart; its keys are set and never NULL, other keys are
    NULL.  Each group has its total and mean sales, its mean fuel price and,
    per markdown column, the mean sales of the rows that report one.
    """
    keys = sorted({k for columns in CHART_KEYS.values() for k in columns})
    code = lambda columns: sum(1 << (len(keys) - 1 - k) for k, name in enumerate(keys) if name not in columns)
    reported = lambda m: F.when(F.col(m).isNotNull(), F.col("weekly_sales"))
    groups = rpt.groupingSets([[F.col(k) for k in columns] for columns in CHART_KEYS.values()], *keys).agg(
        F.grouping_id().alias("_set"), total().alias("total_sales"), mean("weekly_sales").alias("avg_sales"),
        mean("fuel_price").alias("fuel_price"), *[mean(reported(m)).alias(m) for m in MARKDOWNS],
        *[F.count(m).alias(f"n_{m}") for m in MARKDOWNS])
    chart, whole = F.lit(None).cast("string"), F.lit(True)
    for name, columns in CHART_KEYS.items():
        chart = F.when(F.col("_set") == code(columns), F.lit(name)).otherwise(chart)
        for k in columns:
            whole = whole & ((F.col("_set") != code(columns)) | F.col(k).isNotNull())
    return groups.where(whole).withColumn("chart", chart).drop("_set").withColumnRenamed("total_sales", "weekly_sales")


def kpis_by_selection(rpt: DataFrame) -> DataFrame:
    """The KPIs of every selection of the four filters that some row passes; NULL in a filter column means all.

    The detail rows are first added up per combination of the filters' values,
    so the cube is computed over far fewer rows.
    """
    filters = ["store_id", "dept_id", "is_holiday", "store_size"]
    small = rpt.groupBy(*filters).agg(F.sum("weekly_sales").alias("_sum"), F.count("weekly_sales").alias("_n"))
    small = small.withColumns({"_store": F.col("store_id"), "_dept": F.col("dept_id")})
    cube = small.cube(*filters).agg(
        F.grouping_id().alias("_set"), F.coalesce(F.sum("_sum"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_n").cast("double")).alias("avg_sales"),
        F.count_distinct("_store").alias("num_stores"), F.count_distinct("_dept").alias("num_departments"))
    chosen = reduce(lambda so_far, x: so_far & ((F.col("_set").bitwiseAND(1 << (len(filters) - 1 - x[0])) != 0) | F.col(x[1]).isNotNull()),
                    enumerate(filters), F.lit(True))
    return cube.where(chosen).drop("_set")


def factor_points(rpt: DataFrame, factor: str, series: str) -> DataFrame:
    """Scatter points: one per detail row, no fit and no aggregate."""
    if series == "year":
        return rpt.select(factor, "weekly_sales", F.col("year").cast("string").alias("year"))
    return rpt.select(factor, "weekly_sales", series)


def markdown_impact(rpt: DataFrame) -> DataFrame:
    """One point per detail row and reported (non-NULL) markdown."""
    long = rpt.unpivot(["weekly_sales", "store_type"], MARKDOWNS, "markdown", "amount")
    return long.where(F.col("amount").isNotNull()).select("markdown", "amount", "weekly_sales",
                                                           "store_type")


def ordered_report(rpt: DataFrame) -> DataFrame:
    """All detail rows in date order, NULL dates last (for export).

    Stores and departments break ties, so that several tasks can share a week.
    """
    return rpt.orderBy(F.col("store_date").asc_nulls_last(), "store_id", "dept_id")


def fact_history(fact: DataFrame, store_id: int = 1, dept_id: int = 1, n: int = 50) -> DataFrame:
    """First ``n`` versions of one store and department, with formatted sales."""
    rows = fact.where((F.col("store_id") == F.lit(store_id)) & (F.col("dept_id") == F.lit(dept_id)))
    return (rows.orderBy("date_id", "vrsn_start_date").limit(n)
            .select("store_id", "dept_id", "date_id", "weekly_sales",
                    currency_full("weekly_sales").alias("weekly_sales_text"),
                    "vrsn_start_date", "vrsn_end_date", "is_current"))


def scd_summary(fact: DataFrame, store_dim: DataFrame) -> DataFrame:
    """Store dimension rows, current and closed fact rows (filters ignored)."""
    facts = fact.agg(F.count_if("is_current").cast("bigint").alias("current_fact_rows"),
                     F.count_if(~F.col("is_current")).cast("bigint").alias("historical_fact_rows"))
    dims = store_dim.agg(F.count("*").cast("bigint").alias("store_dim_rows"))
    return attach_totals(dims, facts).select("store_dim_rows", "current_fact_rows",
                                             "historical_fact_rows")
