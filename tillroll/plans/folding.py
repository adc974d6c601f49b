"""Keep the latest row of each key of a feed, folding in only loads that are new.

The rows are stored by *cell*: a bucket of stores and a month.  A ledger holds
the number of rows of every load (file name and load time), so a run finds the
loads that came since the last one from two columns of the raw table, and reads
only those whole.  Cells that they touch are written anew; all others stay.

"The latest row wins" is a maximum, so folding loads in one after another, in
any order or twice, gives the same rows as taking all at once.  Where a load has
lost rows, the cells that it had won are rebuilt from the remaining raw rows.
Loads are taken as immutable but for added or removed rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.sources.snapshot import SnapshotTable

#: Cell of rows without store or department: they never match, and every run adds them to the fact again.
INCOMPLETE = "incomplete"
#: About as many rows fit into a task's memory several times over, so sorting them writes nothing to disk.
ROWS_PER_TASK = 200_000
LOAD = schemas.LINEAGE
LEDGER = "source_file_name string, load_ts timestamp_ntz, n long, n_before long"


def cell_of(month: Column, buckets: int, key: tuple[str, ...] = ("store_id", "dept_id")) -> Column:
    """The cell of a row; ``month`` is a number such as 202203, NULL for rows without a date."""
    known = F.col(key[0]).isNotNull()
    for column in key[1:]:
        known = known & F.col(column).isNotNull()
    return F.when(known, F.concat(F.coalesce(month.cast("string"), F.lit("undated")), F.lit("_"), _bucket(buckets).cast("string"))
                  ).otherwise(F.lit(INCOMPLETE))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col("store_id")), F.lit(buckets))


def task_of(month: Column, buckets: int, tasks: int) -> Column:
    """Deals cells to tasks in turn, so that as many tasks as cells get about one each; by hash, some would get several."""
    months = F.floor(month / 100) * 12 + month % 100
    return F.pmod(F.coalesce(months, F.lit(0)) * buckets + _bucket(buckets), F.lit(tasks)).cast("int")


def month_of(date: str) -> Column:
    return F.year(date) * 100 + F.month(date)


def distinct_cells(df: DataFrame, cell: Column) -> set[str]:
    """The cells of some rows; there are at most buckets times months."""
    return {r.cell for r in df.select(cell.alias("cell")).distinct().collect()}


def write_cells(table: SnapshotTable, df: DataFrame, tag: str) -> dict[str, str]:
    """Write rows that are dealt by their column ``cell`` to one folder per cell; returns the folders.

    Rows of a store's week lie together, which makes the files smaller.
    """
    folder = table.write_folder(df.sortWithinPartitions("cell", "store_id", "sales_date"), tag, ["cell"])
    return {name.removeprefix("cell="): f"{folder}/{name}" for name in table.subfolders(folder)}


@dataclass
class Folded:
    """The latest rows of a feed after a run: the folder of each cell, the ledger, and the cells that the run touched."""
    table: SnapshotTable
    columns: T.StructType
    cells: dict[str, str]
    ledger: str
    touched: set[str] = field(default_factory=set)

    def read(self, cells: set[str] | None = None) -> DataFrame:
        """The rows of all or some cells."""
        paths = [path for cell, path in self.cells.items() if cells is None or cell in cells]
        spark = self.table.spark
        return spark.read.schema(self.columns).parquet(*paths) if paths else spark.createDataFrame([], self.columns)

    def as_meta(self) -> dict:
        return {"cells": self.cells, "ledger": self.ledger}


@dataclass
class FoldedFeed:
    """How one feed is folded.

    ``latest`` takes typed rows to one row per key, and also the names of columns
    that follow from the key and by which the rows are dealt already; ``typed``
    takes raw rows to typed ones; ``finish`` derives the stored ``columns`` from the latest rows and
    keeps their ``cell``, and ``reopen`` turns stored rows back into latest ones.
    """
    table: SnapshotTable
    columns: T.StructType
    cell: Column
    typed: Callable[[DataFrame], DataFrame]
    latest: Callable[..., DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    reopen: Callable[[DataFrame], DataFrame] = lambda df: df

    def _ledger(self, raw: DataFrame, before: DataFrame | None) -> str:
        loads = raw.groupBy(*LOAD).agg(F.count("*").alias("n"))
        if before is None:
            loads = loads.withColumn("n_before", F.lit(None).cast("long"))
        else:
            loads = loads.join(before.where("n is not null").select(*LOAD, F.col("n").alias("n_before")), LOAD, "full")
        return self.table.write_folder(loads.coalesce(1), "ledger")

    def fold(self, raw: DataFrame, prior: dict | None, also: set[str] = frozenset()) -> Folded:
        """The feed after this run; ``prior`` is what :meth:`Folded.as_meta` gave after the last one.

        ``also`` names cells to derive anew although no load touches them.
        """
        spark = self.table.spark
        if prior is None:
            at = self._ledger(raw, None)
            n = spark.read.schema(LEDGER).parquet(at).agg(F.sum("n")).first()[0] or 0
            tasks = max(spark.sparkContext.defaultParallelism, n // ROWS_PER_TASK)
            rows = self.latest(self.typed(raw).withColumn("cell", self.cell).repartition(tasks, "cell"), ["cell"])
            cells = write_cells(self.table, self.finish(rows), "state")
            return Folded(self.table, self.columns, cells, at, set(cells))
        before = Folded(self.table, self.columns, prior["cells"], prior["ledger"])
        at = self._ledger(raw, spark.read.schema(LEDGER).parquet(before.ledger))
        ledger = spark.read.schema(LEDGER).parquet(at)
        grown = ledger.where("n > coalesce(n_before, 0)")
        shrunk = ledger.where("n_before > coalesce(n, 0)")
        first, last, lost = ledger.agg(
            F.min(F.when(F.expr("n > coalesce(n_before, 0)"), F.col("load_ts"))),
            F.max(F.when(F.expr("n > coalesce(n_before, 0)"), F.col("load_ts"))),
            F.count_if(F.expr("n_before > coalesce(n, 0)"))).first()
        rebuilt, parts = set(), []
        if lost:
            rebuilt = distinct_cells(before.read().join(shrunk, LOAD, "left_semi"), self.cell)
            parts.append(self.typed(raw).where(self.cell.isin(*rebuilt)))
        if first is not None:
            new = raw.where(F.col("load_ts").between(F.lit(first), F.lit(last))).join(grown, LOAD, "left_semi")
            parts.append(self.typed(new))
        touched = rebuilt | (also & set(before.cells))
        if parts:
            fresh = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
            fresh = spark.read.schema(fresh.schema).parquet(self.table.write_folder(fresh, "fresh"))
            touched |= distinct_cells(fresh, self.cell)
        if not touched:
            return Folded(self.table, self.columns, before.cells, at)
        rows = self.reopen(before.read(touched - rebuilt))
        rows = rows.unionByName(fresh) if parts else rows
        rows = self.latest(rows.withColumn("cell", self.cell).repartition(len(touched), "cell"), ["cell"])
        written = write_cells(self.table, self.finish(rows), "state")
        kept = {cell: path for cell, path in before.cells.items() if cell not in touched}
        return Folded(self.table, self.columns, kept | written, at, touched)
