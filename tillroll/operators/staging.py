"""Staging: typing, deduplication and adjustment of the raw feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import (parse_date, parse_flag, parse_integer, parse_number, trim_text)
from tillroll.operators.dedup import latest_per_key


def type_sales(raw: DataFrame, sales_scale: int = 0) -> DataFrame:
    """Parse the sales feed's text fields; one output row per raw row."""
    return raw.select(
        parse_integer("store_id").alias("store_id"),
        parse_integer("dept_id").alias("dept_id"),
        parse_date("store_date").alias("sales_date"),
        parse_number("weekly_sales", sales_scale).alias("weekly_sales"),
        parse_flag("is_holiday").alias("is_holiday"),
        F.col("source_file_name"),
        F.col("load_ts"),
    )


def latest_sales(typed: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """One row per parsed store, department and date: latest load, then the
    greatest file name, then the greatest amount (NULL last), then true
    before false.  Rows that are already dealt by columns which follow from
    the key, ``dealt_by``, are not shuffled again."""
    return latest_per_key(typed, [*dealt_by, "store_id", "sales_date", "dept_id"],
                          ["load_ts", "source_file_name", "weekly_sales", "is_holiday"])


def adjust_measure(df: DataFrame, adjustments: DataFrame, keys: list[str],
                   measure: str, delta: str = "delta") -> DataFrame:
    """Add the summed non-NULL corrections of matching keys to ``measure``.

    Keys match by plain equality, so a NULL key matches nothing; a NULL
    measure stays NULL.  Corrections are summed per key first, so a key with
    two corrections still yields one row.
    """
    kind = df.schema[measure].dataType
    matchable = F.col(delta).isNotNull()
    for k in keys:
        matchable = matchable & F.col(k).isNotNull()
    deltas = adjustments.where(matchable).groupBy(*keys).agg(F.sum(delta).alias("_delta"))
    joined = df.join(deltas, keys, "left")
    adjusted = (F.col(measure) + F.coalesce(F.col("_delta"), F.lit(0))).cast(kind)
    return joined.withColumn(measure, adjusted).select(*df.columns)


def stage_sales(raw: DataFrame, adjustments: DataFrame | None = None,
                sales_scale: int = 0) -> DataFrame:
    """Typed, deduplicated and adjusted department sales."""
    staged = latest_sales(type_sales(raw, sales_scale))
    if adjustments is not None:
        staged = adjust_measure(staged, adjustments, schemas.SALES_KEY, "weekly_sales")
    return staged.select(*[f.name for f in schemas.stg_sales(sales_scale).fields])


def type_stores(raw: DataFrame) -> DataFrame:
    return raw.select(
        parse_integer("store_id").alias("store_id"),
        trim_text("store_type").alias("store_type"),
        parse_integer("store_size").alias("store_size"),
        F.col("source_file_name"),
        F.col("load_ts"),
    )


def latest_stores(typed: DataFrame) -> DataFrame:
    """One row per parsed store id: latest load, then the greatest file name,
    then the greatest type and size (NULL last)."""
    return latest_per_key(typed, ["store_id"],
                          ["load_ts", "source_file_name", "store_type", "store_size"])


def stage_stores(raw: DataFrame) -> DataFrame:
    """One row per parsed store id, latest load winning (overwrite semantics)."""
    return latest_stores(type_stores(raw)).select(*[f.name for f in schemas.STG_STORES.fields])


def stage_features(raw: DataFrame) -> DataFrame:
    """Typed external factors, one row per raw row (no deduplication)."""
    return raw.select(
        parse_integer("store_id").alias("store_id"),
        parse_date("store_date").alias("sales_date"),
        *[parse_number(m, 7).alias(m) for m in schemas.FEED_MEASURES],
        parse_flag("is_holiday").alias("is_holiday"),
        F.col("source_file_name"),
        F.col("load_ts"),
    )


def latest_features(staged: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """One factors row per store and week for joining to sales: latest load,
    then greatest file name, then greatest measures in feed order (NULL
    last).  Rows without store or date can never match and are dropped.  For
    ``dealt_by`` see :func:`latest_sales`."""
    keyed = staged.where(F.col("store_id").isNotNull() & F.col("sales_date").isNotNull())
    return latest_per_key(keyed, [*dealt_by, "store_id", "sales_date"],
                          ["load_ts", "source_file_name"] + schemas.FEED_MEASURES)
