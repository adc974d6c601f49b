"""Hot keys: one key holding a third of all rows."""

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import record_hash
from tillroll.operators import scd2, staging


def test_hot_staging_key_keeps_the_right_winner(spark):
    # Made-up raw rows for the test: 3000 copies of one key from many loads,
    # next to 6000 rows of other keys.
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        rows.append(("1", "1", "2021-01-01", f"{rng.randint(1, 999)}.{rng.randint(0, 99):02d}",
                     "TRUE", f"f{rng.randint(0, 9)}.csv", dt.datetime(2022, 3, 7) +
                     dt.timedelta(days=rng.randint(0, 30))))
    for i in range(6000):
        rows.append((str(2 + i % 50), str(i % 99 + 1), "2021-01-08", "10", "FALSE", "g.csv",
                     dt.datetime(2022, 3, 7)))
    raw = spark.createDataFrame(rows, schemas.SALES_RAW)
    got = staging.stage_sales(raw).where("store_id = 1").collect()
    hot = [r for r in rows if r[0] == "1"]
    best = max(hot, key=lambda r: (r[6], r[5], decimal.Decimal(r[3]).quantize(decimal.Decimal(1),
                                                                             decimal.ROUND_HALF_UP)))
    assert len(got) == 1
    assert (got[0].load_ts, got[0].source_file_name) == (best[6], best[5])
    assert got[0].weekly_sales == decimal.Decimal(best[3]).quantize(decimal.Decimal(1),
                                                                    decimal.ROUND_HALF_UP)


def test_unparseable_keys_spread_over_partitions(spark):
    # Made-up desired state for the test: a third of the rows have no store.
    rows = []
    for i in range(9000):
        store = None if i % 3 == 0 else i % 40
        rows.append((store, i % 97, 20200103 + (i % 7), decimal.Decimal(i % 1000)))
    src = spark.createDataFrame(rows, "store_id bigint, dept_id bigint, date_id bigint, "
                                      "weekly_sales decimal(18,0)")
    for m in schemas.FACT_MEASURES:
        src = src.withColumn(m, F.lit(None).cast("decimal(18,7)"))
    src = src.withColumn("record_hash", record_hash(scd2.HASHED))
    empty = spark.createDataFrame([], schemas.SALES_FACT)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        planned = scd2.plan_versions(empty, src, "2024-01-01 00:00:00")
        parts = (planned.where("store_id IS NULL")
                 .groupBy(F.spark_partition_id().alias("p")).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    counts = [r["count"] for r in parts]
    assert sum(counts) == 3000
    assert len(counts) >= 4 and max(counts) < 0.5 * sum(counts)
    assert planned.count() == src.count()
