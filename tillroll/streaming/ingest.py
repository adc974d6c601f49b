"""Continuous ingestion of landed files.

The stream carries landed lines (``file_path``, ``line_no``, ``line``,
``landed_ts``); a file's lines may arrive in several micro-batches.  Each goes
through the batch ingestion of :mod:`tillroll.sources.landing`, which skips
files that are loaded as a whole and lines that the stream has loaded.  Because the raw table's
publish is the single commit point, a batch replayed after a stop (inside
its processing or after it) appends nothing twice and nothing partly;
rejected lines quarantined by an interrupted attempt are deduplicated when
the quarantine is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources import landing
from tillroll.sources.snapshot import SnapshotTable


class LandedFilesSink:
    """``foreachBatch`` sink appending each newly landed file once."""

    def __init__(self, feed: landing.Feed, raw: SnapshotTable, quarantine: SnapshotTable,
                 load_ts: str):
        self.feed = feed
        self.raw = raw
        self.quarantine = quarantine
        self.load_ts = load_ts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        landing.ingest_landed_lines(batch, self.feed, self.raw, self.quarantine, self.load_ts, by_line=True)


def start_landed_ingest(lines_stream: DataFrame, sink: LandedFilesSink, checkpoint: str) -> StreamingQuery:
    return (lines_stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint).start())
