"""Replay the raw history as a sequence of scheduled runs of the marts.

A replay names its runs (run time, and optionally a load-time cut-off that
shows a run only the loads it would have seen).  The marts are published
under the shared work folder in a location derived from the input tables'
sizes and modification times and from the run plan, so reports read the
marts already built from the same inputs instead of rebuilding them, and a
replay that stopped part-way continues with its first unpublished run.
"""

from __future__ import annotations

import hashlib
import json
import os
import threading
from dataclasses import dataclass

from pyspark.sql import SparkSession

import tillroll
from tillroll.plans.marts import MartTables, refresh_marts
from tillroll.session import work_root
from tillroll.sources import tables


@dataclass(frozen=True)
class ScheduledRun:
    run_ts: str
    loaded_before: str | None = None


# The standard history: a first build over the loads before September 2022,
# then an incremental run over everything, then a rerun on unchanged feeds.
FIRST_BUILD = ScheduledRun("2024-01-01 00:00:00", "2022-09-01 00:00:00")
INITIAL_BUILD = ScheduledRun("2024-01-01 00:00:00")
SECOND_RUN = ScheduledRun("2024-01-02 00:00:00")
THIRD_RUN = ScheduledRun("2024-01-03 00:00:00")

ONE_RUN = [INITIAL_BUILD]
TWO_RUNS = [FIRST_BUILD, SECOND_RUN]
THREE_RUNS = [FIRST_BUILD, SECOND_RUN, THIRD_RUN]

FEED_TABLES = [tables.SALES_TABLE, tables.STORES_TABLE, tables.FEATURES_TABLE,
               tables.ADJUSTMENTS_TABLE]


def _code_digest() -> str:
    """Digest of this library's source, so changed code never reuses old marts."""
    h = hashlib.sha256()
    base = os.path.dirname(tillroll.__file__)
    for folder, _, files in sorted(os.walk(base)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode() + fh.read())
    return h.hexdigest()[:16]


def input_fingerprint(spark: SparkSession, feed_dir: str, runs: list[ScheduledRun],
                      sales_scale: int = 0) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = {"version": tillroll.__version__, "code": _code_digest(), "scale": sales_scale,
             "runs": [[r.run_ts, r.loaded_before] for r in runs], "inputs": []}
    for name in FEED_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{feed_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        qualified = fs.makeQualified(path)
        summary = fs.getContentSummary(qualified)
        status = fs.getFileStatus(qualified)
        parts["inputs"].append([qualified.toString(), summary.getLength(),
                                summary.getFileCount(), status.getModificationTime()])
    return hashlib.sha256(json.dumps(parts, sort_keys=True).encode()).hexdigest()[:24]


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock_for(root: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(root, threading.Lock())


def replay_marts(spark: SparkSession, feed_dir: str, runs: list[ScheduledRun],
                 sales_scale: int = 0, root: str | None = None) -> MartTables:
    """Marts after ``runs`` over the feeds in ``feed_dir``, building what is missing.

    Jobs of one application that need the same marts at the same time wait
    for one another, and all but the first find them published.
    """
    if root is None:
        key = input_fingerprint(spark, feed_dir, runs, sales_scale)
        root = f"{work_root(spark)}/tillroll/replays/{key}"
    with _lock_for(root):
        marts = MartTables.at(spark, root, sales_scale)
        done = marts.sales_fact.meta().get("runs", [])
        planned = [r.run_ts for r in runs]
        if done != planned[:len(done)]:
            raise RuntimeError(f"{root} holds runs {done}, not a prefix of {planned}")
        for run in runs[len(done):]:
            feeds = tables.read_feeds(spark, feed_dir)
            if run.loaded_before:
                feeds = feeds.loaded_before(run.loaded_before)
            refresh_marts(spark, feeds, marts, run.run_ts)
    return marts


def marts_after_two_runs(spark: SparkSession, feed_dir: str) -> MartTables:
    return replay_marts(spark, feed_dir, TWO_RUNS)
