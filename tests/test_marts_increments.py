"""Runs fold in new loads only, rewrite changed cells only, and give what a full build gives.  All rows are made up."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import staging
from tillroll.plans.folding import INCOMPLETE
from tillroll.plans.marts import MartTables, fold_feeds, plan_fact_run, publish_dimensions, refresh_marts
from tillroll.session import fresh_folder
from tillroll.sources.snapshot import SnapshotTable
from tillroll.sources.tables import RawFeeds, read_feeds

RUNS = [f"2024-02-{day:02d} 00:00:00" for day in range(1, 9)]
KEYED = [*schemas.FACT_KEY, "record_hash"]


def made_up_loads(seed, n_loads):
    """Loads in the order of arrival; their times are shuffled, and later loads restate earlier rows."""
    pick = random.Random(seed)
    loads = []
    for k in pick.sample(range(1, n_loads + 1), n_loads):
        at = dt.datetime(2022, 3, k)
        loads.append([(pick.choice(["1", "02", "3", "x", None]), str(pick.randrange(1, 3)), pick.choice(["2022-01-07", "2022-01-14", "2022-02-04", None]),
                       str(pick.randrange(5)), "FALSE", f"f{k}.csv", at) for _ in range(12)])
    return loads


def made_up_factors(loads):
    return [("1", "2022-01-07", *[str(k)] * 9, "FALSE", f"g{k}.csv", dt.datetime(2022, 3, k + 1)) for k in range(loads)]


def feeds_of(spark, loads, factors=(), adjustments=()):
    sales = spark.createDataFrame([x for load in loads for x in load], schemas.SALES_RAW)
    stores = spark.createDataFrame([("1", "A", "100", "s.csv", dt.datetime(2022, 3, 1))], schemas.STORES_RAW)
    return RawFeeds(sales, stores, spark.createDataFrame(list(factors), schemas.FEATURES_RAW),
                    spark.createDataFrame(list(adjustments), schemas.ADJUSTMENTS))


def live(marts):
    complete = marts.current_fact().dropna(subset=schemas.FACT_KEY)
    return sorted(map(tuple, complete.select(*KEYED).collect()))


def full_build(spark, feeds):
    marts = MartTables.at(spark, fresh_folder(spark, "full"))
    refresh_marts(spark, feeds, marts, RUNS[0], run_checks=False)
    return marts


def test_folded_loads_equal_a_full_build(spark):
    loads, marts = made_up_loads(1, 5), MartTables.at(spark, fresh_folder(spark, "folded"), store_buckets=2)
    adjustment = (1, 1, 1, dt.date(2022, 1, 7), Decimal(100), "made up")
    for run, (n, factors, adjustments) in zip(RUNS, [(2, 1, []), (3, 1, [adjustment]), (3, 3, [adjustment]), (5, 3, [])], strict=False):
        feeds = feeds_of(spark, loads[:n], made_up_factors(factors), adjustments)
        refresh_marts(spark, feeds, marts, run, run_checks=False)
        staged = staging.stage_sales(feeds.sales, feeds.adjustments)
        assert sorted(map(repr, marts.staged_sales().collect())) == sorted(map(repr, staged.collect()))
        assert live(marts) == live(full_build(spark, feeds))


def test_an_unchanged_run_rewrites_nothing(spark, feed_dir):
    marts, feeds = MartTables.at(spark, fresh_folder(spark, "unchanged")), read_feeds(spark, feed_dir)
    refresh_marts(spark, feeds, marts, RUNS[0], run_checks=False)
    before, state = set(marts.sales_fact.paths()), marts.sales_fact.meta()["sales"]["cells"]
    refresh_marts(spark, feeds, marts, RUNS[1], run_checks=False)
    after = set(marts.sales_fact.paths())
    assert len(before) > 30 and before < after
    assert {x.rsplit("cell=")[1] for x in after - before} == {INCOMPLETE}
    assert marts.sales_fact.meta()["sales"]["cells"] == state


def test_only_cells_with_a_changed_row_are_rewritten(spark):
    row = lambda store, date, sales, day: (store, "1", date, sales, "FALSE", f"f{day}.csv", dt.datetime(2022, 3, day))
    first = [row(store, date, "5", 1) for store in "123" for date in ("2022-01-07", "2022-02-04")]
    marts = MartTables.at(spark, fresh_folder(spark, "changed"), store_buckets=1)
    refresh_marts(spark, feeds_of(spark, [first]), marts, RUNS[0], run_checks=False)
    before = set(marts.sales_fact.paths())
    again = [row("1", "2022-01-07", "5.0", 2), row("2", "2022-02-04", "6", 2)]  # the first repeats its value
    refresh_marts(spark, feeds_of(spark, [first, again]), marts, RUNS[1], run_checks=False)
    new = {x.rsplit("cell=")[1] for x in set(marts.sales_fact.paths()) - before}
    assert new == {"202202_0", "closed"} and len(before - set(marts.sales_fact.paths())) == 1
    assert marts.fact().count() == 7


def test_new_loads_alone_are_read_whole(spark):
    """Rows of known loads are not parsed again: a date in one of them that turned into junk goes unnoticed."""
    loads, marts = made_up_loads(2, 3), MartTables.at(spark, fresh_folder(spark, "new-loads"))
    refresh_marts(spark, feeds_of(spark, loads[:2]), marts, RUNS[0], run_checks=False)
    spoilt = [[(*x[:2], "soon", *x[3:]) for x in load] for load in loads[:2]]
    refresh_marts(spark, feeds_of(spark, [*spoilt, loads[2]]), marts, RUNS[1], run_checks=False)
    assert live(marts) == live(full_build(spark, feeds_of(spark, loads)))


def test_a_stop_between_staging_and_publishing_leaves_old_and_new_apart(spark, monkeypatch):
    from tillroll.plans import marts as plan
    loads, marts = made_up_loads(3, 2), MartTables.at(spark, fresh_folder(spark, "stopped"))
    refresh_marts(spark, feeds_of(spark, loads[:1]), marts, RUNS[0], run_checks=False)
    before = marts.staged_sales().count()
    with monkeypatch.context() as stopped:
        stopped.setattr(plan, "publish_fact_run", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            refresh_marts(spark, feeds_of(spark, loads), marts, RUNS[1], run_checks=False)
    assert marts.staged_sales().count() == before
    refresh_marts(spark, feeds_of(spark, loads), marts, RUNS[1], run_checks=False)
    assert marts.staged_sales().count() == staging.stage_sales(feeds_of(spark, loads).sales).count()


def test_withdrawn_loads_give_way_to_older_values(spark):
    loads, marts = made_up_loads(4, 4), MartTables.at(spark, fresh_folder(spark, "withdrawn"))
    refresh_marts(spark, feeds_of(spark, loads), marts, RUNS[0], run_checks=False)
    closed_before = marts.fact().where("not is_current").count()
    left = feeds_of(spark, loads[:2])
    refresh_marts(spark, left, marts, RUNS[1], run_checks=False, close_vanished=True)
    assert live(marts) == live(full_build(spark, left))
    assert marts.current_fact().count() == full_build(spark, left).fact().count()
    assert marts.fact().where("not is_current").count() > closed_before == 0
    closed = marts.fact().where("not is_current")
    assert closed.where(F.col("vrsn_end_date") != F.lit(RUNS[1]).cast("timestamp_ntz")).count() == 0


def test_storage_is_reclaimed_without_touching_what_is_read(spark):
    loads, marts = made_up_loads(5, 4), MartTables.at(spark, fresh_folder(spark, "reclaimed"))
    for run, n in zip(RUNS, (1, 3, 4), strict=False):
        refresh_marts(spark, feeds_of(spark, loads[:n]), marts, run, run_checks=False)
    tables = [marts.fact(), marts.staged_sales(), marts.date_dim.read(), marts.store_dim.read()]
    before = [sorted(map(repr, x.collect())) for x in tables]
    assert min(marts.reclaim().values()) > 0 and set(marts.reclaim().values()) == {0}
    assert not marts.sales_fact.unneeded_files()
    assert [sorted(map(repr, x.collect())) for x in tables] == before
    refresh_marts(spark, feeds_of(spark, loads), marts, RUNS[4], run_checks=False)
    assert live(marts) == live(full_build(spark, feeds_of(spark, loads)))


def test_versions_of_one_pair_are_read_from_the_files_that_can_hold_them(spark):
    loads, marts = made_up_loads(3, 4), MartTables.at(spark, fresh_folder(spark, "pairs"), store_buckets=3)
    for run, n in zip(RUNS, [2, 4], strict=False):
        refresh_marts(spark, feeds_of(spark, loads[:n]), marts, run, run_checks=False)
    everything = marts.fact()
    for store, dept in [(1, 1), (2, 2), (3, 1), (4, 1)]:
        want = everything.where((F.col("store_id") == store) & (F.col("dept_id") == dept))
        assert sorted(map(repr, marts.pair_versions(store, dept).collect())) == sorted(map(repr, want.collect()))
    assert not everything.where("NOT is_current").isEmpty()
    opened = spark.read.parquet(*marts.sales_fact.paths()).select("store_id", "dept_id", "_metadata.file_path", F.monotonically_increasing_id().alias("row"))
    by_file = {}
    for r in opened.orderBy("row").collect():
        by_file.setdefault(r.file_path, []).append((r.store_id or 0, r.dept_id or 0))
    assert max(map(len, by_file.values())) > 1 and all(rows == sorted(rows) for rows in by_file.values())


def test_versions_of_one_pair_prune_folders_and_push_the_keys_down(spark, capsys):
    marts = full_build(spark, feeds_of(spark, made_up_loads(4, 2)))
    marts.pair_versions(1, 1).explain("formatted")
    plan = capsys.readouterr().out
    assert "cell" in plan.split("PartitionFilters: ")[1].split("\n")[0]
    assert "EqualTo(store_id,1), EqualTo(dept_id,1)" in plan


def test_touched_cells_are_versioned_in_one_shuffle_without_digests(spark):
    row = lambda store, sales, day: (store, "1", "2022-01-07", sales, "FALSE", f"f{day}.csv", dt.datetime(2022, 3, day))
    loads = [[row("1", "5", 1), row("2", "5", 1)], [row("1", "6", 2)]]
    marts = MartTables.at(spark, fresh_folder(spark, "one-shuffle"))
    refresh_marts(spark, feeds_of(spark, loads[:1], made_up_factors(1)), marts, RUNS[0], run_checks=False)
    staged = fold_feeds(marts, feeds_of(spark, loads, made_up_factors(2)))
    plan = plan_fact_run(marts, staged, publish_dimensions(marts, staged, RUNS[1])[0], RUNS[1])
    shuffles = [x for x in plan.rows._jdf.queryExecution().executedPlan().toString().splitlines() if "- Exchange " in x]
    assert len(shuffles) == 1
    stored = spark.read.parquet(*marts.sales_fact.paths())
    assert not {"fact_row_id", "record_hash"} & set(stored.columns)
    assert all(len(r.fact_row_id) == len(r.record_hash) == 32 for r in marts.fact().collect())


def test_a_first_build_shuffles_each_sales_row_once_to_stage_it(spark, monkeypatch):
    plans, write = [], SnapshotTable.write_folder

    def noted(table, df, tag, *args):
        if tag == "state" and "reported_sales" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(table, df, tag, *args)

    monkeypatch.setattr(SnapshotTable, "write_folder", noted)
    feeds = feeds_of(spark, made_up_loads(5, 2))
    feeds.adjustments = None
    fold_feeds(MartTables.at(spark, fresh_folder(spark, "staged-once")), feeds)
    assert len(plans) == 1 and plans[0].count("Exchange ") == 1


def test_each_task_versions_one_cell(spark):
    row = lambda store, month: (str(store), "1", f"2022-{month:02d}-07", "5", "FALSE", "f1.csv", dt.datetime(2022, 12, 30))
    feeds = feeds_of(spark, [[row(store, month) for store in range(1, 41) for month in range(1, 13)]])
    marts = MartTables.at(spark, fresh_folder(spark, "dealt"), store_buckets=4)
    staged = fold_feeds(marts, feeds)
    plan = plan_fact_run(marts, staged, publish_dimensions(marts, staged, RUNS[0])[0], RUNS[0])
    rows = plan.rows.select(F.spark_partition_id().alias("task"), F.floor(F.col("date_id") / 100).alias("month"),
                            F.pmod(F.xxhash64("store_id"), F.lit(4)).alias("bucket")).distinct()
    cells = rows.groupBy("task").count().collect()
    assert len(cells) == 48 and {x["count"] for x in cells} == {1}
