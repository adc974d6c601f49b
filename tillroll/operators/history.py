"""Reading the versioned fact through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.dedup import latest_per_key
from tillroll.operators.staging import adjust_measure


def fact_as_of(fact: DataFrame, moment: str) -> DataFrame:
    """Versions valid at ``moment``: started at or before it, not ended by it."""
    t = F.lit(moment).cast("timestamp_ntz")
    return fact.where((F.col("vrsn_start_date") <= t)
                      & (F.col("vrsn_end_date").isNull() | (F.col("vrsn_end_date") > t)))


def version_change_log(fact: DataFrame, key: list[str] = schemas.FACT_KEY) -> DataFrame:
    """Each closed version paired with the version of its key that replaced it.

    The successor starts exactly when the closed row ends; a date with both
    holiday flags has several equal successors, of which one counts.  ``sales_changed``
    compares old and new sales with NULL equal only to NULL, so false means
    only the external factors changed.
    """
    closed = fact.where(~F.col("is_current")).select(
        *key, F.col("vrsn_end_date").alias("changed_at"), F.col("weekly_sales").alias("old_sales"))
    successors = (fact.groupBy(*key, F.col("vrsn_start_date").alias("changed_at"))
                  .agg(F.max("weekly_sales").alias("new_sales")))
    joined = closed.join(successors, key + ["changed_at"], "inner")
    return joined.select(*key, "changed_at", "old_sales", "new_sales",
                         (~F.col("old_sales").eqNullSafe(F.col("new_sales"))).alias("sales_changed"))


def sales_revision_history(typed_sales: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Each week's rows and sales as they stood after every load date that changed them.

    A later load date always wins, so a key's value after a date is that of
    its last load date by then.  Every key adds its difference to its week on
    that date; running sums of these differences are the week's history.
    """
    daily = latest_per_key(typed_sales.where("sales_date is not null").withColumn("load_date", F.to_date("load_ts")),
                           [*schemas.SALES_KEY, "load_date"], ["load_ts", "source_file_name", "weekly_sales", "is_holiday"])
    of_key = Window.partitionBy(*schemas.SALES_KEY).orderBy("load_date")
    value = F.coalesce("weekly_sales", F.lit(0))
    steps = adjust_measure(daily, adjustments, schemas.SALES_KEY, "weekly_sales").select(
        "sales_date", "load_date", F.lag("load_date").over(of_key).isNull().cast("long").alias("new_rows"),
        (value - F.coalesce(F.lag(value).over(of_key), F.lit(0))).alias("difference"))
    weeks = steps.groupBy("sales_date", "load_date").agg(F.sum("new_rows").alias("new_rows"), F.sum("difference").alias("difference"))
    of_week = Window.partitionBy("sales_date").orderBy("load_date")
    return weeks.where("new_rows > 0 or difference != 0").select(
        "sales_date", "load_date", F.sum("new_rows").over(of_week).alias("dept_rows"),
        F.sum("difference").over(of_week).cast("bigint").alias("weekly_sales"),
        F.when(F.lag("load_date").over(of_week).isNotNull(), F.col("difference")).cast("bigint").alias("change"))
