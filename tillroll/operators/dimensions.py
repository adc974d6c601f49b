"""Dimensions rebuilt in full on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import date_key


def audit_stamp(run_ts: str):
    """The run's single timestamp, used for every audit column it writes."""
    return F.lit(run_ts).cast("timestamp_ntz")


def date_dim(stg_sales: DataFrame, run_ts: str) -> DataFrame:
    """Distinct observed (date, holiday flag) pairs with a ``yyyymmdd`` key.

    It is not a full calendar, and a date seen with both flags yields two
    rows sharing one ``date_id`` (the uniqueness check reports it).  The NULL
    date is kept as a row with a NULL key.
    """
    ts = audit_stamp(run_ts)
    pairs = stg_sales.select("sales_date", "is_holiday").distinct()
    return pairs.select(date_key("sales_date").alias("date_id"),
                        F.col("sales_date").alias("store_date"),
                        "is_holiday",
                        ts.alias("insert_date"), ts.alias("update_date"))


def store_dept_pairs(stg_sales: DataFrame) -> DataFrame:
    """Distinct (store, department) pairs seen in sales, NULLs included."""
    return stg_sales.select("store_id", "dept_id").distinct()


def enrich_stores(pairs: DataFrame, stg_stores: DataFrame) -> DataFrame:
    """Store and department pairs with their store's type and size (left join
    on the store; a NULL store id matches nothing)."""
    stores = stg_stores.select("store_id", "store_type", "store_size")
    return pairs.join(stores, "store_id", "left")


def store_dim(stg_sales: DataFrame, stg_stores: DataFrame, run_ts: str) -> DataFrame:
    """Type 1 store dimension at store and department grain.

    Every pair with sales gets the latest attributes of its store, NULL when
    the store is unknown (a NULL store id matches nothing).  Being a rebuild,
    the audit stamps are this run's for every row.
    """
    ts = audit_stamp(run_ts)
    joined = enrich_stores(store_dept_pairs(stg_sales), stg_stores)
    return joined.select("store_id", "dept_id", "store_type", "store_size",
                         ts.alias("insert_date"), ts.alias("update_date"))
