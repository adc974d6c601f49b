"""Stops, restarts, split files and overlapping loads lose and repeat nothing.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.staging import type_sales
from tillroll.session import fresh_folder
from tillroll.sources import landing
from tillroll.sources.snapshot import SnapshotTable
from tillroll.streaming.ingest import LandedFilesSink

LOAD_TS = "2023-01-10 00:00:00"
HEADER = "store_id,dept_id,store_date,weekly_sales,is_holiday"


def sales(spark, *rows):
    made = [(store and str(store), "1", "2020-01-03", str(amount), "FALSE", "f.csv", dt.datetime(2022, 3, day)) for store, amount, day in rows]
    return spark.createDataFrame(made, schemas.SALES_RAW)


def landed(spark, *lines, name="s.csv", first=1):
    rows = [(f"landing/sales/{name}", first + k, line, dt.datetime(2023, 1, 1)) for k, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.LANDED_LINES)


def empty_raw(spark):
    root = fresh_folder(spark, "recovery")
    raw = SnapshotTable(spark, f"{root}/raw", schemas.SALES_RAW)
    return raw, SnapshotTable(spark, f"{root}/rejects", schemas.REJECTS)


def test_a_file_split_over_two_batches_is_loaded_once_and_whole(spark):
    raw, rejects = empty_raw(spark)
    sink = LandedFilesSink(landing.SALES_FEED, raw, rejects, LOAD_TS)
    sink(landed(spark, HEADER, "1,1,2023-01-06,5,FALSE", "1,2,2023-01-06,5,FALSE"), 0)
    second = landed(spark, "1,3,2023-01-06,5,FALSE", "1,3,2023-01-06,5,FALSE", first=4)
    sink(second, 1)
    sink(second, 1)
    assert sorted(r.dept_id for r in raw.read().collect()) == ["1", "2", "3", "3"]


def test_loaded_line_numbers_are_not_sent_whole_to_every_executor(spark):
    raw, rejects = empty_raw(spark)
    LandedFilesSink(landing.SALES_FEED, raw, rejects, LOAD_TS)(landed(spark, HEADER, "1,1,2023-01-06,5,FALSE"), 0)
    lines = landing.parse_landed_lines(landed(spark, "1,2,2023-01-06,5,FALSE", first=3), landing.SALES_FEED)
    plan = landing._not_loaded(lines, landing.loaded_files(raw, raw.version()))._jdf.queryExecution().executedPlan().toString()
    by_line = [x for x in plan.splitlines() if "Join" in x and "line_no" in x]
    assert by_line and all("SortMergeJoin" in x for x in by_line)


def test_overlapping_loads_append_a_file_once(spark, monkeypatch):
    raw, rejects = empty_raw(spark)
    lines = landed(spark, HEADER, "1,1,2023-01-06,5,FALSE")
    publish, late = raw.publish, [True]

    def after_another(*args, **kwargs):
        if late.pop() if late else False:
            landing.ingest_landed_lines(lines, landing.SALES_FEED, SnapshotTable(spark, raw.root, schemas.SALES_RAW), None, LOAD_TS)
        return publish(*args, **kwargs)

    monkeypatch.setattr(raw, "publish", after_another)
    landing.ingest_landed_lines(lines, landing.SALES_FEED, raw, rejects, LOAD_TS)
    assert raw.read().count() == 1


def test_equal_rejected_lines_of_csv_files_all_stay(spark, tmp_path):
    (tmp_path / "s.csv").write_text(f"{HEADER}\n1,2\n1,2\n")
    raw, rejects = empty_raw(spark)
    landing.ingest_csv_files(spark, str(tmp_path), landing.SALES_FEED, raw, rejects, LOAD_TS)
    assert landing.read_quarantine(rejects).count() == 2


def test_a_bad_line_is_quarantined_once(spark, tmp_path):
    (tmp_path / "s.csv").write_text(f"{HEADER}\n1,2\n")
    raw, rejects = empty_raw(spark)
    for _ in range(3):
        landing.ingest_csv_files(spark, str(tmp_path), landing.SALES_FEED, raw, rejects, LOAD_TS)
    assert rejects.read().count() == 1


def test_rejects_of_a_stopped_load_reach_the_quarantine_with_the_next(spark, monkeypatch):
    raw, rejects = empty_raw(spark)
    with monkeypatch.context() as stopped:
        stopped.setattr(rejects, "add_folders", lambda folders: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            landing.ingest_landed_lines(landed(spark, HEADER, "1,2"), landing.SALES_FEED, raw, rejects, LOAD_TS)
    landing.ingest_landed_lines(landed(spark, HEADER, "1,2"), landing.SALES_FEED, raw, rejects, LOAD_TS)
    assert rejects.read().count() == 1


def test_a_withdrawn_file_can_be_loaded_again(spark):
    raw, _ = empty_raw(spark)
    good, bad = (landed(spark, HEADER, f"1,{n},2023-01-06,5,FALSE", name=f"s{n}.csv") for n in (1, 2))
    landing.ingest_landed_lines(good, landing.SALES_FEED, raw, None, LOAD_TS)
    landing.ingest_landed_lines(bad, landing.SALES_FEED, raw, None, "2023-01-11 00:00:00")
    kept = raw.paths()[0]
    landing.withdraw_loads(raw, F.col("load_ts") > "2023-01-10 12:00:00")
    assert [r.dept_id for r in raw.read().collect()] == ["1"] and kept in raw.paths()
    corrected = landed(spark, HEADER, "1,3,2023-01-06,5,FALSE", name="s2.csv")
    for lines in (good, corrected):
        landing.ingest_landed_lines(lines, landing.SALES_FEED, raw, None, "2023-01-12 00:00:00")
    assert sorted(r.dept_id for r in raw.read().collect()) == ["1", "3"]


@pytest.mark.parametrize(("line", "flag", "reason"), [
    ('1,2,2023-01-06,5,"FALSE', '"FALSE', None),
    ('1,2,2023-01-06,"5,0",FALSE\r', "FALSE", None),
    ("1,2,2023-01-06,5,FALSE\r\r", "FALSE\r", None),
    ("1,2", None, "field_count"),
    ("1,2,2023-01-06,5,", None, None),
])
def test_fields_of_a_landed_line(spark, line, flag, reason):
    row = landing.parse_landed_lines(landed(spark, HEADER, line), landing.SALES_FEED).first()
    assert (row.is_holiday, row.reason) == (flag, reason)


def test_junk_dates_fail_without_ansi_mode(spark):
    from tillroll.functions import parse_date
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="not a date"):
            spark.createDataFrame([("soon",)], "d string").select(parse_date("d")).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_week_over_week_looks_exactly_seven_days_back(spark):
    from tillroll.operators.analytics import sales_week_over_week
    days = [(1, 1, dt.date(2020, 1, 3), 5), (1, 1, dt.date(2020, 1, 8), 9), (1, 1, dt.date(2020, 1, 10), 7)]
    rows = spark.createDataFrame(days, "store_id bigint, dept_id bigint, sales_date date, weekly_sales int")
    found = {r.sales_date.day: r.prev_sales for r in sales_week_over_week(rows).collect()}
    assert found == {3: None, 8: None, 10: 5}


def test_a_closed_version_with_equal_successors_gives_one_row(spark):
    from tillroll.operators.history import version_change_log
    one, two = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(1, 1, 1, one, two, False, 5), (1, 1, 1, two, None, True, 6), (1, 1, 1, two, None, True, 6)]
    fact = spark.createDataFrame(rows, "store_id long, dept_id long, date_id long, vrsn_start_date timestamp_ntz, "
                                       "vrsn_end_date timestamp_ntz, is_current boolean, weekly_sales long")
    assert [(r.old_sales, r.new_sales) for r in version_change_log(fact).collect()] == [(5, 6)]
