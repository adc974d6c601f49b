"""Published snapshots: versions, atomic replacement, failed writes."""

import pytest
from pyspark.sql import functions as F

from tillroll.session import fresh_folder
from tillroll.sources.snapshot import SnapshotTable, StaleVersion


def test_versions_and_overwrite(spark):
    t = SnapshotTable(spark, fresh_folder(spark, "snap"))
    assert t.version() is None
    t.overwrite(spark.range(5), "a")
    t.append(spark.range(5, 7), "b")
    assert t.version() == 2 and t.read().count() == 7
    t.overwrite(spark.range(3), "c")
    assert t.read().count() == 3
    assert t.read(version=2).count() == 7


def test_failed_write_keeps_published_version(spark):
    t = SnapshotTable(spark, fresh_folder(spark, "snap"))
    t.overwrite(spark.range(10), "good")
    bad = spark.range(100).where(F.when(F.col("id") == 50, F.raise_error(F.lit("stop"))).isNull())
    with pytest.raises(Exception):
        t.overwrite(bad, "bad")
    assert t.version() == 1 and t.read().count() == 10


def test_a_writer_that_started_from_an_older_version_is_refused(spark):
    root = fresh_folder(spark, "snap")
    a, b = SnapshotTable(spark, root), SnapshotTable(spark, root)
    started = a.version() or 0
    b.overwrite(spark.range(3), "b")
    with pytest.raises(StaleVersion):
        a.publish([], {}, after=started)
    assert a.version() == 1 and a.read().count() == 3


def test_overlapping_appends_both_survive(spark, monkeypatch):
    root = fresh_folder(spark, "snap")
    a, b = SnapshotTable(spark, root), SnapshotTable(spark, root)
    publish, late = a.publish, [True]

    def after_another(*args, **kwargs):
        if late.pop() if late else False:
            b.append(spark.range(2), "b")
        return publish(*args, **kwargs)

    monkeypatch.setattr(a, "publish", after_another)
    a.append(spark.range(5), "a")
    assert a.read().count() == 7


def test_staged_models_as_views(spark, feed_dir):
    from tillroll.operators import staging
    from tillroll.sources import tables
    raw = tables.scan_source(spark, feed_dir, tables.STORES_TABLE)
    tables.materialize_view(staging.stage_stores(raw), "stg_stores")
    n = spark.sql("SELECT count(*) AS n FROM stg_stores WHERE store_id IS NOT NULL").first().n
    assert n == staging.stage_stores(raw).where("store_id IS NOT NULL").count()


def test_two_decimal_sales_scale(spark):
    import datetime as dt
    from tillroll import schemas
    from tillroll.operators import staging
    # Made-up raw rows for the test.
    raw = spark.createDataFrame([("1", "1", "2020-01-03", "24924.505", "TRUE", "f.csv",
                                  dt.datetime(2022, 3, 7))], schemas.SALES_RAW)
    row = staging.stage_sales(raw, None, sales_scale=2).first()
    assert str(row.weekly_sales) == "24924.51"
