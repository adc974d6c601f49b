"""Landed-file ingestion against a direct Python reading of the same lines."""

import datetime as dt
import os
import re

import pandas as pd
import pytest

from tillroll import schemas
from tillroll.session import fresh_folder
from tillroll.sources import landing
from tillroll.sources.snapshot import SnapshotTable

RAW_TABLE = {"sales": "dept_sales_raw", "stores": "store_raw", "features": "factor_raw"}
RAW_SCHEMA = {"sales": schemas.SALES_RAW, "stores": schemas.STORES_RAW,
              "features": schemas.FEATURES_RAW}
LOAD_TS = "2023-01-10 00:00:00"


def split_outside_quotes(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def valid_date(v):
    if v is None:
        return True
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def expected(folder, feed):
    lines = pd.read_parquet(os.path.join(folder, "landed_lines.parquet"))
    loaded = set(pd.read_parquet(os.path.join(folder, RAW_TABLE[feed.name] + ".parquet"),
                                 columns=["source_file_name"])["source_file_name"])
    rows, rejects = [], []
    for r in lines.sort_values(["file_path", "line_no"]).itertuples():
        if not r.file_path.startswith(feed.prefix):
            continue
        name = r.file_path.rsplit("/", 1)[-1]
        if name in loaded or r.line_no == 1:
            continue
        text = r.line[1:] if r.line.startswith("﻿") else r.line
        text = text[:-1] if text.endswith("\r") else text
        if text == "":
            continue
        parts = split_outside_quotes(text)
        values = []
        for p in parts:
            if len(p) >= 2 and p.startswith('"') and p.endswith('"'):
                p = p[1:-1]
            values.append(p if p != "" else None)
        if len(values) != len(feed.fields):
            rejects.append((r.file_path, r.line_no, r.line, "field_count"))
        elif feed.date_field and not valid_date(values[feed.fields.index(feed.date_field)]):
            rejects.append((r.file_path, r.line_no, r.line, "bad_date"))
        else:
            rows.append(tuple(values) + (name, dt.datetime(2023, 1, 10)))
    return rows, rejects


def run(spark, folder, feed):
    wh = fresh_folder(spark, "ingest-test")
    raw = SnapshotTable(spark, f"{wh}/raw", RAW_SCHEMA[feed.name])
    raw.adopt([os.path.join(folder, RAW_TABLE[feed.name] + ".parquet")])
    quarantine = SnapshotTable(spark, f"{wh}/rejects", schemas.REJECTS)
    lines = spark.read.parquet(os.path.join(folder, "landed_lines.parquet"))
    first = landing.ingest_landed_lines(lines, feed, raw, quarantine, LOAD_TS)
    again = landing.ingest_landed_lines(lines, feed, raw, quarantine, LOAD_TS)
    return first, again, quarantine


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("feed", ["sales", "stores", "features"])
def test_ingest_matches_direct_reading(spark, folder, feed):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    spec = landing.FEEDS[feed]
    want_rows, want_rejects = expected(path, spec)
    first, again, quarantine = run(spark, path, spec)
    got = sorted(map(tuple, first.appended.collect()), key=repr)
    assert got == sorted(want_rows, key=repr)
    assert again.appended.count() == 0
    got_rejects = sorted(map(tuple, landing.read_quarantine(quarantine).collect()), key=repr)
    assert got_rejects == sorted(want_rejects, key=repr)


def test_csv_files_round_trip(spark, tmp_path):
    # Made-up landed files for the test: a byte-order mark, CRLF line ends,
    # a quoted amount with a comma, a short line and an impossible date.
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "s_1.csv").write_bytes(
        "﻿store_id,dept_id,store_date,weekly_sales,is_holiday\r\n"
        '1,2,2023-01-06,"3,846.36",FALSE\r\n1,3,2023-01-06,12.5\r\n'
        "1,4,2023-02-30,7,TRUE\r\n,5,,NA,\r\n".encode("utf-8"))
    (folder / "s_2.csv").write_text("store_id,dept_id,store_date,weekly_sales,is_holiday\n"
                                    "9,9,2023-01-13,10,FALSE\n")
    wh = fresh_folder(spark, "csv-test")
    raw = SnapshotTable(spark, f"{wh}/raw", schemas.SALES_RAW)
    raw.publish([], {})
    quarantine = SnapshotTable(spark, f"{wh}/rejects", schemas.REJECTS)
    res = landing.ingest_csv_files(spark, str(folder), landing.SALES_FEED, raw, quarantine, LOAD_TS)
    rows = sorted(((r.store_id, r.dept_id, r.weekly_sales, r.source_file_name)
                   for r in res.appended.collect()), key=repr)
    assert rows == sorted([("1", "2", "3,846.36", "s_1.csv"), (None, "5", "NA", "s_1.csv"),
                           ("9", "9", "10", "s_2.csv")], key=repr)
    rejects = sorted((r.line_no, r.line, r.reason) for r in quarantine.read().collect())
    assert rejects == [(3, "1,3,2023-01-06,12.5", "field_count"), (4, "1,4,2023-02-30,7,TRUE", "bad_date")]
    again = landing.ingest_csv_files(spark, str(folder), landing.SALES_FEED, raw, quarantine,
                                     LOAD_TS)
    assert again.appended.count() == 0


def test_lines_are_numbered_across_the_parts_of_large_files(spark, tmp_path):
    want = set()
    for name, n_lines in [("a", 400), ("b", 3), ("c", 150), ("empty", 0)]:
        lines = ["" if i % 7 == 0 else f"{name}{i}" + "x" * (i * 13 % 40) for i in range(1, n_lines + 1)]
        (tmp_path / f"{name}.csv").write_text("".join(f"{line}\n" for line in lines))
        want |= {(f"{name}.csv", i, line) for i, line in enumerate(lines, 1)}
    sizes = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "10"}
    before = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        rows = landing.numbered_lines(spark, str(tmp_path)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(rows) == len(want)
    assert {(r.file_path.rsplit("/", 1)[-1], r.line_no, r.line) for r in rows} == want
