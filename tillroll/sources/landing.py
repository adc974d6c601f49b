"""Ingestion of landed CSV files into the raw tables.

Two forms of the landing area are supported:

* files on storage (:func:`ingest_csv_files`), whose lines are numbered while
  Spark reads the files in parts;
* a table of landed lines (:func:`ingest_landed_lines`) with one row per
  physical line (``file_path``, ``line_no``, ``line``).

Lines are parsed with built-in string functions, which handle a byte-order
mark, CRLF line ends, quoted fields and blank lines, so every rejected line keeps
its text and position.  Both forms append the accepted rows to a raw table with lineage (the file's base
name and the load time), skip files whose name the raw table already holds,
and write refused lines to a quarantine table.  The raw table's publish is
the single commit point: a stopped load leaves it unchanged, and loading the
same files again appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.sources.snapshot import SnapshotTable, StaleVersion


@dataclass(frozen=True)
class Feed:
    """One landed feed: where its files land and what a line holds."""

    name: str
    prefix: str
    fields: tuple[str, ...]
    date_field: str | None


SALES_FEED = Feed("sales", "landing/sales/", tuple(schemas.SALES_CSV_FIELDS), "store_date")
STORES_FEED = Feed("stores", "landing/stores/", tuple(schemas.STORES_CSV_FIELDS), None)
FEATURES_FEED = Feed("features", "landing/features/", tuple(schemas.FEATURES_CSV_FIELDS),
                     "store_date")
FEEDS = {f.name: f for f in (SALES_FEED, STORES_FEED, FEATURES_FEED)}

# One field after its comma.  Commas inside double quotes belong to the field;
# a quote that is never closed reaches to the end of the line.
CSV_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def base_name(path_col) -> F.Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(path_col, "/", -1)


def valid_iso_date(c: F.Column) -> F.Column:
    """True for NULL or a real calendar date written ``yyyy-MM-dd``."""
    return c.isNull() | (c.rlike(ISO_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull())


def parse_landed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Split the feed's landed lines into fields and give each a verdict.

    Header lines and empty lines are dropped.  The result has ``file_path``,
    ``line_no``, ``line``, ``source_file_name``, one column per field (text,
    empty as NULL, enclosing quotes removed) and ``reason``: NULL for an
    accepted line, else ``field_count`` or ``bad_date``.
    """
    return _parse(lines.where(F.col("file_path").startswith(feed.prefix)), feed)


def _parse(rows: DataFrame, feed: Feed) -> DataFrame:
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^﻿", ""), r"\r\z", "")
    rows = rows.withColumn("_text", text).where((F.col("line_no") > 1) & (F.col("_text") != ""))
    parts = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(CSV_FIELD), F.lit(1))
    values = F.transform(parts, lambda v: F.nullif(F.regexp_replace(v, r'(?s)^"(.*)"\z', "$1"), F.lit("")))
    rows = rows.withColumn("_values", values)
    out = [F.get("_values", F.lit(i)).alias(name) for i, name in enumerate(feed.fields)]
    reason = F.when(F.size("_values") != len(feed.fields), F.lit("field_count"))
    if feed.date_field:
        idx = feed.fields.index(feed.date_field)
        reason = reason.when(~valid_iso_date(F.get("_values", F.lit(idx))), F.lit("bad_date"))
    return rows.select("file_path", "line_no", "line",
                       base_name(F.col("file_path")).alias("source_file_name"),
                       *out, reason.alias("reason"))


_LEDGERS = "file_ledgers"
_REFUSED = "rejected_folders"


_LEDGER = "source_file_name string, line_no bigint"


def loaded_files(raw: SnapshotTable, version: int) -> DataFrame:
    """What a version of a raw table has loaded: file names, with a line number where only that line is loaded.

    Every load records what it appended in a small ledger folder that is
    published together with the data.  A table adopted without ledgers is
    read once, one compressed column, and its names become the first ledger
    at the next load.
    """
    ledgers = raw.meta(version).get(_LEDGERS) if version else []
    if ledgers is None:
        return _whole_files(raw.read(version))
    if not ledgers:
        return raw.spark.createDataFrame([], _LEDGER)
    return raw.spark.read.schema(_LEDGER).parquet(*ledgers)


def _whole_files(rows: DataFrame) -> DataFrame:
    return rows.select("source_file_name", F.lit(None).cast("bigint").alias("line_no")).distinct()


def _not_loaded(rows: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows of files that are not loaded; of a partly loaded file, its other lines.

    Line numbers take little room in files and much in memory, so Spark would
    take a long ledger for a small table and send it whole to every executor.
    """
    fresh = rows.join(loaded.where("line_no IS NULL"), "source_file_name", "left_anti")
    if "line_no" not in rows.columns:
        return fresh
    return fresh.join(loaded.where("line_no IS NOT NULL").hint("merge"), ["source_file_name", "line_no"], "left_anti")


@dataclass
class IngestResult:
    appended: DataFrame
    rejected: DataFrame
    raw_version: int | None


def _publish(raw: SnapshotTable, quarantine: SnapshotTable | None, rows: DataFrame, fields: tuple[str, ...],
             load_ts: str, tag: str, by_line: bool = False) -> IngestResult:
    """Write the rows, their ledger and the rejected lines, and publish all
    in one manifest: the load's single commit point.  The quarantine then lists
    every folder of rejected lines that the manifest names, so each line is
    quarantined once, and a load stopped before this is completed by the next.

    If another load is published meanwhile, the check for loaded files is made
    again over its ledger.
    """
    spark = raw.spark
    while True:
        before = raw.version() or 0
        fresh = _not_loaded(rows, loaded_files(raw, before))
        accepted = fresh.where(F.col("reason").isNull())
        meta = raw.meta(before) if before else {}
        ledgers = meta.get(_LEDGERS) if before else []
        if ledgers is None:
            ledgers = [raw.write_folder(_whole_files(raw.read(before)), "ledger-seed")]
        ts = F.lit(load_ts).cast("timestamp_ntz")
        folder = raw.write_folder(accepted.select(*fields, "source_file_name", ts.alias("load_ts")), tag)
        appended = spark.read.schema(raw.schema).parquet(folder) if raw.schema else \
            spark.read.parquet(folder)
        loaded = fresh.select("source_file_name", F.col("line_no").cast("bigint")) if by_line else _whole_files(fresh)
        ledger = raw.write_folder(loaded, f"ledger-{tag}")
        rejected = fresh.where(F.col("reason").isNotNull()).select(*[f.name for f in schemas.REJECTS.fields])
        paths = raw.paths(before) if before else []
        refused = meta.get(_REFUSED, [])
        if quarantine is not None:
            refused = refused + [quarantine.write_folder(rejected, tag)]
        try:
            version = raw.publish(paths + [folder], {**meta, _LEDGERS: ledgers + [ledger], _REFUSED: refused}, after=before)
        except StaleVersion:
            continue
        if quarantine is not None:
            quarantine.add_folders(refused)
        return IngestResult(appended, rejected, version)


def ingest_landed_lines(lines: DataFrame, feed: Feed, raw: SnapshotTable,
                        quarantine: SnapshotTable | None, load_ts: str, by_line: bool = False) -> IngestResult:
    """Append the feed's landed files that are not loaded yet to ``raw``.

    With ``by_line`` the lines may be part of a file: later loads append the
    file's other lines, and these only once.
    """
    return _publish(raw, quarantine, parse_landed_lines(lines, feed), feed.fields, load_ts, f"load-{feed.name}", by_line)


def read_quarantine(quarantine: SnapshotTable) -> DataFrame:
    """Rejected lines; a numbered line quarantined by a retried load appears once.

    Equal lines without a number may be different lines of a file, so all stay.
    """
    rows = quarantine.read()
    numbered = rows.where("line_no IS NOT NULL").dropDuplicates(["file_path", "line_no", "line", "reason"])
    return numbered.unionByName(rows.where("line_no IS NULL"))


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of text files under ``folder``: ``file_path``, ``line_no`` from 1, and ``line``.

    Large files are read in parts.  Within a part, lines have consecutive row
    numbers; counting the lines of each part first gives the number that its
    first line has in the file.  Only these counts, one row per part, are shuffled.
    """
    part = ["file_path", "_start"]
    lines = (spark.read.text(folder)
             .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_row")))
    parts = lines.groupBy(*part).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*part, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    return lines.join(parts, part).select("file_path", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


def ingest_csv_files(spark: SparkSession, folder: str, feed: Feed, raw: SnapshotTable,
                     quarantine: SnapshotTable | None, load_ts: str) -> IngestResult:
    """Append CSV files on storage under ``folder`` that are not loaded yet."""
    return _publish(raw, quarantine, _parse(numbered_lines(spark, folder), feed), feed.fields, load_ts, f"csv-{feed.name}")


def withdraw_loads(raw: SnapshotTable, withdrawn: Column) -> int:
    """Take rows back out of a raw table; returns the version without them.

    Only folders that hold such rows are written anew, without them.  The names
    of their files leave the ledger, so corrected files of the same names can
    be loaded afterwards.
    """
    before = raw.version()
    rows, paths, meta = raw.read(before), raw.paths(before), raw.meta(before)
    names = rows.where(withdrawn).select("source_file_name").distinct()
    files = raw.spark.read.schema(raw.schema).parquet(*paths).where(withdrawn).select("_metadata.file_path").distinct().collect()
    place = lambda path: unquote(urlsplit(path).path)
    held = {path for path in paths if any(place(x.file_path).startswith(place(path)) for x in files)}
    if not held:
        return before
    left = raw.spark.read.schema(raw.schema).parquet(*held).where(~F.coalesce(withdrawn, F.lit(False)))
    folder = raw.write_folder(left, "without-withdrawn")
    ledger = raw.write_folder(loaded_files(raw, before).join(names, "source_file_name", "left_anti"), "ledger")
    return raw.publish([x for x in paths if x not in held] + [folder], {**meta, _LEDGERS: [ledger]}, after=before)
