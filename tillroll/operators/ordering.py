"""Row numbers over groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import fresh_folder

_PLACE_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def number_rows(df: DataFrame, keys: list[str], order: list[Column], name: str = "row_no") -> DataFrame:
    """Add each row's place within its keys, from 1, without gathering a key's rows in one task.

    The rows are sorted over all partitions and written once to the work
    folder; a place is then the place within the partition plus the key's rows
    in earlier partitions.  Ties are in no set order.
    """
    at = fresh_folder(df.sparkSession, "numbered")
    df.orderBy(*keys, *order).withColumn("_id", F.monotonically_increasing_id()).write.parquet(at)
    rows = df.sparkSession.read.parquet(at).withColumn("_part", F.shiftright("_id", _PLACE_BITS))
    parts = rows.groupBy(*keys, "_part").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_part").alias("_of"), "_first",
                         F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col("_part") == F.col("_of"))
    return rows.join(parts, same).select(
        *df.columns, (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias(name))
