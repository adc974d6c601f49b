"""Data-quality checks and audits.  Checks return violations as DataFrames;
they report rather than prevent bad rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import parse_integer, parse_number
from tillroll.operators.scd2 import current_rows

# The declared checks of the marts: (table, column, test).
MART_CHECKS = [
    ("date_dim", "date_id", "not_null"),
    ("date_dim", "date_id", "unique"),
    ("date_dim", "store_date", "not_null"),
    ("store_dim", "store_id", "not_null"),
    ("store_dim", "dept_id", "not_null"),
    ("sales_fact", "store_id", "not_null"),
    ("sales_fact", "dept_id", "not_null"),
    ("sales_fact", "date_id", "not_null"),
]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """Non-NULL values of ``columns`` that occur more than once, with counts."""
    return (df.dropna(subset=columns).groupBy(*columns).agg(F.count("*").alias("n_records"))
            .where(F.col("n_records") > 1))


def _result(table: str, column: str, test: str, failures: str) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(test).alias("test"), F.col(failures).cast("bigint").alias("failures"))


def check_marts(date_dim: DataFrame, store_dim: DataFrame, sales_fact: DataFrame) -> DataFrame:
    """The eight declared checks, one failure count each (0 passes).

    Not-null checks of a table share one pass over it; every check runs even
    when another fails.
    """
    tables = {"date_dim": date_dim, "store_dim": store_dim, "sales_fact": sales_fact}
    rows = []
    for name, df in tables.items():
        nn = [c for (t, c, test) in MART_CHECKS if t == name and test == "not_null"]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
        rows.append(counts.select(F.inline(F.array(*(_result(name, c, "not_null", c) for c in nn)))))
    for (t, c, test) in MART_CHECKS:
        if test == "unique":
            dup = check_unique(tables[t], [c]).agg(F.count("*").alias("failures"))
            rows.append(dup.select(F.inline(F.array(_result(t, c, "unique", "failures")))))
    return reduce(DataFrame.unionByName, rows)


def duplicate_date_keys(date_dim: DataFrame) -> DataFrame:
    """Repeated non-NULL ``date_id`` values of the date dimension."""
    return check_unique(date_dim, ["date_id"])


def null_key_facts(fact: DataFrame) -> DataFrame:
    """Fact versions with a missing store, department or date key."""
    return fact.where(F.col("store_id").isNull() | F.col("dept_id").isNull()
                      | F.col("date_id").isNull())


def feature_key_repeats(stg_features: DataFrame) -> DataFrame:
    """Store-weeks occurring more than once in the typed factors feed.

    ``n_distinct`` counts distinct measure combinations (NULL equal to NULL):
    1 means exact or equivalent repeats, more means revisions.  Counting is
    two grouped aggregations, so no group is ever collected.
    """
    keyed = stg_features.where(F.col("store_id").isNotNull() & F.col("sales_date").isNotNull())
    combos = keyed.groupBy("store_id", "sales_date", *schemas.FEED_MEASURES).agg(
        F.count("*").alias("n"))
    return (combos.groupBy("store_id", "sales_date")
            .agg(F.sum("n").cast("bigint").alias("n_records"),
                 F.count("*").cast("bigint").alias("n_distinct"))
            .where(F.col("n_records") > 1))


def raw_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Exactly repeated raw rows (text compared as stored) with their count."""
    cols = raw.columns
    return (raw.groupBy(*cols).agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1).select(*cols, "copies"))


def raw_load_audit(raw_sales: DataFrame) -> DataFrame:
    """Per loaded file and load time: rows, and the defects staging will meet."""
    cols = raw_sales.columns
    distinct_rows = raw_sales.groupBy(*cols).agg(F.count("*").alias("n"))
    bad = lambda cond: F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("bigint")
    return distinct_rows.groupBy("source_file_name", "load_ts").agg(
        F.sum("n").cast("bigint").alias("rows"),
        bad(parse_integer("store_id").isNull()).alias("bad_store_rows"),
        bad(parse_integer("dept_id").isNull()).alias("bad_dept_rows"),
        bad(F.col("store_date").isNull()).alias("null_date_rows"),
        bad(parse_number("weekly_sales").isNull()).alias("null_sales_rows"),
        (F.sum("n") - F.count("*")).cast("bigint").alias("repeated_rows"),
    )


def check_scd2_integrity(fact: DataFrame, key: list[str] = schemas.FACT_KEY) -> DataFrame:
    """Structural rules of a versioned fact, one violation count each.

    Only rows with a complete key count.  ``one_current_per_key``: keys with
    other than one current row; ``unique_row_id``: ids on more than one row;
    ``open_iff_current``: current rows with an end, or closed rows without;
    ``end_after_start``: ends not after their start; ``chained``: closed rows
    that no version of their key continues.
    """
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    rows = fact.where(cond)
    open_mismatch = ((F.col("is_current") & F.col("vrsn_end_date").isNotNull())
                     | (~F.col("is_current") & F.col("vrsn_end_date").isNull()))
    ends_early = (F.col("vrsn_end_date").isNotNull()
                  & (F.col("vrsn_end_date") <= F.col("vrsn_start_date")))
    per_key = rows.groupBy(*key).agg(F.count_if("is_current").alias("n"),
                                     F.count_if(open_mismatch).alias("oic"),
                                     F.count_if(ends_early).alias("eas"))
    shape = per_key.agg(F.count_if(F.col("n") != 1).alias("one"),
                        F.coalesce(F.sum("oic"), F.lit(0)).alias("oic"),
                        F.coalesce(F.sum("eas"), F.lit(0)).alias("eas"))
    unique_ids = (rows.where(F.col("fact_row_id").isNotNull()).groupBy("fact_row_id")
                  .agg(F.count("*").alias("n"))
                  .agg(F.count_if(F.col("n") > 1).alias("violations")))
    starts = rows.select(*key, F.col("vrsn_start_date").alias("vrsn_end_date")).distinct()
    unchained = (rows.where(~F.col("is_current") & F.col("vrsn_end_date").isNotNull())
                 .join(starts, key + ["vrsn_end_date"], "left_anti")
                 .agg(F.count("*").alias("violations")))

    def labelled(df, **rules):
        rows = [F.struct(F.lit(rule).alias("rule"), F.col(col).cast("bigint").alias("violations")) for rule, col in rules.items()]
        return df.select(F.inline(F.array(*rows)))

    return reduce(DataFrame.unionByName, [
        labelled(shape, one_current_per_key="one", open_iff_current="oic", end_after_start="eas"),
        labelled(unique_ids, unique_row_id="violations"),
        labelled(unchained, chained="violations"),
    ])


def reconcile_sales_layers(raw_sales: DataFrame, stg_sales: DataFrame, fact: DataFrame,
                           rpt: DataFrame) -> DataFrame:
    """Per store, rows and sales in the raw feed, staged sales, current facts and the detail dataset.

    Unparseable store ids share the row with a NULL id; a layer without rows
    for a store counts 0.  Each layer is summed per store before the layers meet.
    """
    layers = {"raw": raw_sales.select(parse_integer("store_id").alias("store_id"), F.lit(0).alias("weekly_sales")),
              "staged": stg_sales, "fact": current_rows(fact), "report": rpt}
    sums = [rows.groupBy("store_id").agg(F.count("*").alias("n"), F.sum("weekly_sales").cast("bigint").alias("sales"))
            .withColumn("layer", F.lit(name)) for name, rows in layers.items()]
    of = lambda layer, column: F.coalesce(F.sum(F.when(F.col("layer") == layer, F.col(column))), F.lit(0)).cast("bigint")
    return reduce(DataFrame.unionByName, sums).groupBy("store_id").agg(
        of("raw", "n").alias("raw_rows"),
        *[of(layer, column).alias(f"{layer}_{name}") for layer in ("staged", "fact", "report")
          for column, name in (("n", "rows"), ("sales", "sales"))])


def store_feed_gaps(stg_sales: DataFrame, stg_stores: DataFrame) -> DataFrame:
    """Stores the two feeds disagree on.

    ``no_sales``: a store of the store feed that no staged sales row names;
    ``no_attributes``: a store with staged sales but no row in the store feed,
    with the number of its staged sales rows (its facts get NULL type and
    size).  NULL store ids are left out: they never match anyway.
    """
    sold = (stg_sales.where(F.col("store_id").isNotNull()).groupBy("store_id")
            .agg(F.count("*").cast("bigint").alias("sales_rows")))
    known = stg_stores.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    no_sales = known.join(sold, "store_id", "left_anti").select(
        "store_id", F.lit("no_sales").alias("issue"), F.lit(0).cast("bigint").alias("sales_rows"))
    no_attributes = sold.join(known, "store_id", "left_anti").select(
        "store_id", F.lit("no_attributes").alias("issue"), "sales_rows")
    return no_sales.unionByName(no_attributes)
