"""Scans of the raw feeds and of published marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas

# Names of the raw tables as they are stored in a feed folder.
SALES_TABLE = "dept_sales_raw"
STORES_TABLE = "store_raw"
FEATURES_TABLE = "factor_raw"
ADJUSTMENTS_TABLE = "sales_adjustment"
LANDED_TABLE = "landed_lines"


def scan_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a temporary view for SQL users; the view follows
    its sources, so it is never stale and never stored."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@dataclass
class RawFeeds:
    """The raw tables one run of the marts reads."""

    sales: DataFrame
    stores: DataFrame
    features: DataFrame
    adjustments: DataFrame | None = None

    def loaded_before(self, cutoff: str) -> "RawFeeds":
        """The feeds as they stood before ``cutoff``: rows of later loads left out.

        Replaying history this way rebuilds the marts as an earlier run saw
        them; the adjustments table has no load time and is kept whole.
        """
        ts = F.lit(cutoff).cast("timestamp_ntz")
        return RawFeeds(self.sales.where(F.col("load_ts") < ts),
                        self.stores.where(F.col("load_ts") < ts),
                        self.features.where(F.col("load_ts") < ts),
                        self.adjustments)


def read_feeds(spark: SparkSession, folder: str, with_adjustments: bool = True) -> RawFeeds:
    """The four raw tables of a feed folder."""
    adjustments = scan_source(spark, folder, ADJUSTMENTS_TABLE) if with_adjustments else None
    return RawFeeds(
        sales=scan_source(spark, folder, SALES_TABLE),
        stores=scan_source(spark, folder, STORES_TABLE),
        features=scan_source(spark, folder, FEATURES_TABLE),
        adjustments=adjustments,
    )


def empty_adjustments(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.ADJUSTMENTS)
