"""Declared schemas of the raw feeds, staged tables and marts.

CSV schemas are never inferred.  Every column is nullable: the quality checks
report NULLs rather than prevent them.
"""

from __future__ import annotations

from pyspark.sql import types as T

LINEAGE = ["source_file_name", "load_ts"]

# External factors in the order the fact table and its change hash use them.
FACT_MEASURES = ["fuel_price", "temperature", "unemployment", "cpi",
                 "markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]

# The same factors in the order the features feed sends them.
FEED_MEASURES = ["temperature", "fuel_price", "markdown1", "markdown2", "markdown3",
                 "markdown4", "markdown5", "cpi", "unemployment"]

SALES_KEY = ["store_id", "dept_id", "sales_date"]
FACT_KEY = ["store_id", "dept_id", "date_id"]

MEASURE_TYPE = T.DecimalType(18, 7)


def _strings(names):
    return [T.StructField(n, T.StringType()) for n in names]


def _lineage():
    return [T.StructField("source_file_name", T.StringType()),
            T.StructField("load_ts", T.TimestampNTZType())]


SALES_RAW = T.StructType(_strings(["store_id", "dept_id", "store_date", "weekly_sales",
                                   "is_holiday"]) + _lineage())
STORES_RAW = T.StructType(_strings(["store_id", "store_type", "store_size"]) + _lineage())
FEATURES_RAW = T.StructType(_strings(["store_id", "store_date"] + FEED_MEASURES
                                     + ["is_holiday"]) + _lineage())

# CSV payload columns of each landed feed, in header order.
SALES_CSV_FIELDS = ["store_id", "dept_id", "store_date", "weekly_sales", "is_holiday"]
STORES_CSV_FIELDS = ["store_id", "store_type", "store_size"]
FEATURES_CSV_FIELDS = ["store_id", "store_date"] + FEED_MEASURES + ["is_holiday"]

LANDED_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_ts", T.TimestampNTZType()),
])

REJECTS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

ADJUSTMENTS = T.StructType([
    T.StructField("adjustment_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("dept_id", T.LongType()),
    T.StructField("sales_date", T.DateType()),
    T.StructField("delta", T.DecimalType(18, 0)),
    T.StructField("note", T.StringType()),
])


def stg_sales(sales_scale: int = 0) -> T.StructType:
    return T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("dept_id", T.LongType()),
        T.StructField("sales_date", T.DateType()),
        T.StructField("weekly_sales", T.DecimalType(18, sales_scale)),
        T.StructField("is_holiday", T.BooleanType()),
    ] + _lineage())


STG_STORES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("store_size", T.LongType()),
] + _lineage())

STG_FEATURES = T.StructType(
    [T.StructField("store_id", T.LongType()), T.StructField("sales_date", T.DateType())]
    + [T.StructField(m, MEASURE_TYPE) for m in FEED_MEASURES]
    + [T.StructField("is_holiday", T.BooleanType())] + _lineage())

DATE_DIM = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("store_date", T.DateType()),
    T.StructField("is_holiday", T.BooleanType()),
    T.StructField("insert_date", T.TimestampNTZType()),
    T.StructField("update_date", T.TimestampNTZType()),
])

STORE_DIM = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("dept_id", T.LongType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("store_size", T.LongType()),
    T.StructField("insert_date", T.TimestampNTZType()),
    T.StructField("update_date", T.TimestampNTZType()),
])


def sales_fact(sales_scale: int = 0) -> T.StructType:
    return T.StructType(
        [T.StructField("fact_row_id", T.StringType()),
         T.StructField("store_id", T.LongType()),
         T.StructField("dept_id", T.LongType()),
         T.StructField("date_id", T.LongType()),
         T.StructField("weekly_sales", T.DecimalType(18, sales_scale))]
        + [T.StructField(m, MEASURE_TYPE) for m in FACT_MEASURES]
        + [T.StructField("insert_ts", T.TimestampNTZType()),
           T.StructField("update_ts", T.TimestampNTZType()),
           T.StructField("vrsn_start_date", T.TimestampNTZType()),
           T.StructField("vrsn_end_date", T.TimestampNTZType()),
           T.StructField("is_current", T.BooleanType()),
           T.StructField("record_hash", T.StringType())])


SALES_FACT = sales_fact(0)
FACT_COLUMNS = [f.name for f in SALES_FACT.fields]

REPORT_COLUMNS = (["store_id", "dept_id", "date_id", "store_date", "is_holiday", "weekly_sales"]
                  + FACT_MEASURES
                  + ["store_type", "store_size", "year", "month_num", "month_name",
                     "year_month", "is_holiday_label"])
