"""One scheduled run of the marts: raw feeds to date dimension, store
dimension and versioned sales fact.

Staged sales, staged factors and the fact's current rows are stored by cell, a
bucket of stores and a month.  A run:

1. folds the loads that came since the last run into the staged feeds;
2. rebuilds and publishes both dimensions;
3. versions the cells that these loads touched: staged sales, factors and the
   fact's current rows meet in one shuffle by cell and are written where they
   lie, next to the rows that the run closes.  Cells in which no row differs keep
   their earlier folder.  Source rows with an incomplete key open a version on
   every run, which is added to a cell of its own;
4. publishes the fact in one step: its manifest names the closed and current
   folders and the staged state that they follow from.  Until then the previous
   version stays in force, fact and staged feeds alike, so a run stopped at any
   point can simply be started again;
5. runs the declared data-quality checks on the published marts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.operators import dimensions, scd2, staging
from tillroll.operators.quality import check_marts, check_unique
from tillroll.plans.folding import INCOMPLETE, Folded, FoldedFeed, cell_of, distinct_cells, month_of, task_of
from tillroll.sources.snapshot import SnapshotTable
from tillroll.sources.tables import RawFeeds

#: Cell of closed versions; they are written once and never compared.
CLOSED = "closed"
#: Store buckets of a first run: a few, and one more for so many raw sales rows, so that a task can hold a cell.
STORE_BUCKETS, ROWS_PER_BUCKET = 4, 8_000_000


@dataclass
class MartTables:
    """Where the three marts of one warehouse are published.

    ``store_buckets`` counts for the first run, which by default chooses it by
    the size of the sales feed.  One task handles a bucket's month.
    """

    date_dim: SnapshotTable
    store_dim: SnapshotTable
    sales_fact: SnapshotTable
    root: str
    staged: SnapshotTable
    sales_scale: int = 0
    store_buckets: int | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str, sales_scale: int = 0, store_buckets: int | None = None) -> "MartTables":
        root = root.rstrip("/")
        return cls(SnapshotTable(spark, f"{root}/date_dim", schemas.DATE_DIM),
                   SnapshotTable(spark, f"{root}/store_dim", schemas.STORE_DIM),
                   SnapshotTable(spark, f"{root}/sales_fact", schemas.sales_fact(sales_scale)),
                   root, SnapshotTable(spark, f"{root}/staged"), sales_scale, store_buckets)

    def fact(self) -> DataFrame:
        return read_fact(self.sales_fact)

    def current_fact(self) -> DataFrame:
        return scd2.current_rows(self.fact(), True)

    def pair_versions(self, store_id: int, dept_id: int) -> DataFrame:
        """All versions of one store and department.

        Only closed versions and the cells of the store's bucket are opened.
        Their files are sorted by store and department, so Parquet's own minima
        and maxima leave a few pages of each to read.
        """
        buckets = self.sales_fact.meta().get("store_buckets", STORE_BUCKETS)
        bucket = F.pmod(F.xxhash64(F.lit(store_id).cast("long")), F.lit(buckets)).cast("string")
        rows = _read_fact_paths(self.sales_fact, self.sales_fact.paths(),
                                (F.col("cell") == CLOSED) | (F.substring_index("cell", "_", -1) == bucket))
        return rows.where((F.col("store_id") == store_id) & (F.col("dept_id") == dept_id))

    def staged_sales(self) -> DataFrame:
        """Staged sales as the published fact was built from them."""
        state = self.sales_fact.meta().get("sales")
        schema = schemas.stg_sales(self.sales_scale)
        if state is None:
            return self.staged.spark.createDataFrame([], schema)
        return self.staged.spark.read.schema(schema).parquet(*state["cells"].values())

    def reclaim(self) -> dict[str, int]:
        """Delete what these objects wrote and no published mart needs; returns the data files deleted per table."""
        meta = self.sales_fact.meta()
        states = [meta[x] for x in ("sales", "features") if x in meta]
        needed = [path for x in states for path in (*x["cells"].values(), x["ledger"])] + [meta.get("adjustments") or ""]
        deleted = {name: getattr(self, name).reclaim() for name in ("date_dim", "store_dim", "sales_fact")}
        return deleted | {"staged": self.staged.reclaim(needed)}


@dataclass
class StagedFeeds:
    """Staged feeds as DataFrames."""
    sales: DataFrame
    stores: DataFrame
    features: DataFrame


@dataclass
class FoldedFeeds:
    """The stored state of the staged feeds after a run has folded in new loads."""
    sales: Folded
    features: Folded
    stores: DataFrame
    adjustments: str | None


@dataclass
class FactPlan:
    """Rows to write, the stored cells whose current rows they replace where one differs, and dates that the date dimension repeats."""
    rows: DataFrame | None
    replaced: set[str]
    repeated_dates: dict[str, int] = field(default_factory=dict)


@dataclass
class RunResult:
    run_ts: str
    fact_version: int
    checks: list[dict] = field(default_factory=list)

    @property
    def failed_checks(self) -> list[dict]:
        return [c for c in self.checks if c["failures"]]


def stage_feeds(feeds: RawFeeds, sales_scale: int = 0) -> StagedFeeds:
    return StagedFeeds(
        sales=staging.stage_sales(feeds.sales, feeds.adjustments, sales_scale),
        stores=staging.stage_stores(feeds.stores),
        features=staging.stage_features(feeds.features),
    )


def _folder_schema(fact_schema: T.StructType) -> T.StructType:
    """Schema of the fact's data folders: the stored columns plus the folder
    partitions, declared so reads infer nothing."""
    cols = [f for f in fact_schema.fields if f.name in scd2.STORED and f.name != "is_current"]
    return T.StructType(cols + [T.StructField("run", T.StringType()), T.StructField("is_current", T.BooleanType()),
                                T.StructField("cell", T.StringType())])


def _read_fact_paths(table: SnapshotTable, paths: list[str], folders: Column | None = None) -> DataFrame:
    """Rows of some of the fact's folders; ``folders`` is a condition on the folder partitions."""
    if not paths:
        return table.spark.createDataFrame([], table.schema)
    df = (table.spark.read.schema(_folder_schema(table.schema)).option("basePath", f"{table.root}/data")
          .parquet(*paths))
    return scd2.with_digests(df if folders is None else df.where(folders))


def read_fact(table: SnapshotTable) -> DataFrame:
    """All published versions of the fact, in schema order."""
    return _read_fact_paths(table, table.paths())


def _tag(run_ts: str) -> str:
    return re.sub(r"[^0-9]", "", run_ts)[:14]


def _cell(path: str) -> str:
    return path.rsplit("cell=", 1)[1]


def prior_state(marts: MartTables, cells: set[str] | None = None) -> DataFrame:
    """The fact's current rows, of some cells or all, or a typed empty set before the first run."""
    return _read_fact_paths(marts.sales_fact, [x for x in marts.sales_fact.paths()
                                               if _cell(x) != CLOSED and (cells is None or _cell(x) in cells)])


def _sales_feed(marts: MartTables, buckets: int, adjustments: DataFrame | None) -> FoldedFeed:
    columns = [f.name for f in schemas.stg_sales(marts.sales_scale).fields]

    def finish(latest: DataFrame) -> DataFrame:
        rows = latest.withColumn("reported_sales", F.col("weekly_sales"))
        if adjustments is not None:
            rows = staging.adjust_measure(rows, adjustments, schemas.SALES_KEY, "weekly_sales")
        return rows.select(*columns, "reported_sales", "cell")

    schema = T.StructType([*schemas.stg_sales(marts.sales_scale).fields,
                           T.StructField("reported_sales", T.DecimalType(18, marts.sales_scale))])
    return FoldedFeed(marts.staged, schema, cell_of(month_of("sales_date"), buckets),
                      lambda raw: staging.type_sales(raw, marts.sales_scale), staging.latest_sales, finish,
                      lambda stored: stored.withColumn("weekly_sales", F.col("reported_sales")).drop("reported_sales"))


def _features_feed(marts: MartTables, buckets: int) -> FoldedFeed:
    schema = T.StructType([f for f in schemas.STG_FEATURES.fields if f.name != "is_holiday"])
    return FoldedFeed(marts.staged, schema, cell_of(month_of("sales_date"), buckets, ("store_id",)),
                      lambda raw: staging.stage_features(raw).where("store_id IS NOT NULL AND sales_date IS NOT NULL").drop("is_holiday"),
                      staging.latest_features,
                      lambda latest: latest.select(*schema.names, "cell"))


def _readjusted_cells(marts: MartTables, feeds: RawFeeds, buckets: int) -> tuple[str | None, set[str]]:
    """A copy of the adjustments, and the cells whose adjustments changed since the last run."""
    before = marts.sales_fact.meta().get("adjustments")
    columns = [*schemas.SALES_KEY, "delta"]
    now = None if feeds.adjustments is None else feeds.adjustments.select(*columns)
    at = None if now is None else marts.staged.write_folder(now, "adjustments")
    if not marts.sales_fact.exists():
        return at, set()
    copies = [(marts.staged.spark.createDataFrame([], schemas.ADJUSTMENTS).select(*columns) if x is None
               else marts.staged.spark.read.parquet(x)).withColumn("n", F.lit(n)) for x, n in ((before, -1), (at, 1))]
    changed = copies[0].unionByName(copies[1]).groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0")
    return at, distinct_cells(changed, cell_of(month_of("sales_date"), buckets))


def fold_feeds(marts: MartTables, feeds: RawFeeds) -> FoldedFeeds:
    """Bring the stored state of the staged feeds up to date; publishes nothing."""
    meta = marts.sales_fact.meta()
    if marts.store_buckets is None:
        marts.store_buckets = meta.get("store_buckets") or max(STORE_BUCKETS, feeds.sales.count() // ROWS_PER_BUCKET)
    buckets = meta.get("store_buckets", marts.store_buckets)
    adjustments, readjusted = _readjusted_cells(marts, feeds, buckets)
    return FoldedFeeds(
        _sales_feed(marts, buckets, feeds.adjustments).fold(feeds.sales, meta.get("sales"), readjusted),
        _features_feed(marts, buckets).fold(feeds.features, meta.get("features")),
        staging.stage_stores(feeds.stores), adjustments)


def publish_dimensions(marts: MartTables, staged: FoldedFeeds, run_ts: str) -> tuple[DataFrame, DataFrame]:
    tag, sales = _tag(run_ts), staged.sales.read()
    marts.date_dim.overwrite(dimensions.date_dim(sales, run_ts), tag, {"run_ts": run_ts})
    marts.store_dim.overwrite(dimensions.store_dim(sales, staged.stores, run_ts), tag,
                              {"run_ts": run_ts})
    return marts.date_dim.read(), marts.store_dim.read()


class DuplicateFactKeys(ValueError):
    """The desired fact state holds a complete key more than once."""


def _repeated_dates(date_dim: DataFrame) -> dict[str, int]:
    """Dates with several rows in the date dimension, which multiply their sales; bounded by the calendar."""
    return {str(r.date_id): r.n_records for r in check_unique(date_dim, ["date_id"]).collect()}


def _source(staged: FoldedFeeds, date_dim: DataFrame, cells: set[str]) -> DataFrame:
    """Desired state of the fact in some cells.  Incomplete rows may have a store, so they look through all factors."""
    return scd2.fact_source(staged.sales.read(cells), date_dim, staged.features.read(None if INCOMPLETE in cells else cells))


def plan_fact_run(marts: MartTables, staged: FoldedFeeds, date_dim: DataFrame, run_ts: str,
                  guard_duplicate_keys: bool = False, close_vanished: bool = False) -> FactPlan:
    """What this run writes to the fact: rows that it closes, and current rows of the cells that change.

    A date loaded with both holiday flags has two date-dimension rows and so
    doubles its sales in the desired state.  By default that is versioned as
    it is (the uniqueness check reports the date); with
    ``guard_duplicate_keys`` the run stops before writing anything.

    With ``close_vanished``, current rows whose key no source row equals are
    closed too.
    """
    meta = marts.sales_fact.meta()
    last = meta.get("run_ts")
    if last is not None and run_ts <= last:
        raise ValueError(f"run time {run_ts} must be later than the last published run {last}")
    old, new = meta.get("repeated_dates", {}), _repeated_dates(date_dim)
    months = {k[:6] for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    cells = set(staged.sales.cells)
    touched = staged.sales.touched | staged.features.touched | {x for x in cells if x.split("_")[0] in months}
    touched = cells if last is None or close_vanished else touched & cells
    if guard_duplicate_keys:
        repeated = check_unique(_source(staged, date_dim, touched), schemas.FACT_KEY).limit(5).collect()
        if repeated:
            raise DuplicateFactKeys(f"fact keys occur more than once: {repeated}")
    parts, stored = [], {_cell(x) for x in marts.sales_fact.paths()} - {CLOSED}
    keyed = (touched | stored if close_vanished else touched) - {INCOMPLETE}
    if keyed:
        sales = scd2.lookup_date_key(staged.sales.read(keyed), date_dim)
        task = task_of(_month_of_key(), meta.get("store_buckets", marts.store_buckets), len(keyed))
        parts.append(scd2.plan_cells(None if last is None else prior_state(marts, keyed), sales, staged.features.read(keyed),
                                     task, len(keyed), run_ts, close_vanished))
    if INCOMPLETE in cells:
        parts.append(scd2.open_versions(_source(staged, date_dim, {INCOMPLETE}), run_ts))
    if close_vanished and INCOMPLETE in stored:
        parts.append(scd2.closed(prior_state(marts, {INCOMPLETE}), run_ts))
        keyed.add(INCOMPLETE)
    return FactPlan(reduce(DataFrame.unionByName, parts) if parts else None, keyed & stored, new)


def _month_of_key() -> Column:
    return F.floor(F.col("date_id") / 100).cast("long")


def _fact_cell(buckets: int):
    return cell_of(_month_of_key(), buckets)


def write_fact_run(marts: MartTables, plan: FactPlan, run_ts: str) -> str | None:
    """Write the run's folder, partitioned by ``is_current`` and cell, each file sorted by store and department; publishes nothing."""
    if plan.rows is None:
        return None
    buckets = marts.sales_fact.meta().get("store_buckets", marts.store_buckets)
    rows = plan.rows.withColumn("cell", F.when(F.col("is_current"), _fact_cell(buckets)).otherwise(F.lit(CLOSED)))
    parts = ["is_current", "cell"]
    rows = rows.drop(*scd2.DIGESTS).sortWithinPartitions(*parts, "store_id", "dept_id")
    return marts.sales_fact.write_folder(rows, f"run={_tag(run_ts)}", parts)


def publish_fact_run(marts: MartTables, staged: FoldedFeeds, plan: FactPlan, folder: str | None, run_ts: str,
                     meta: dict | None = None, after: int | None = None) -> int:
    """Make the written run part of the fact, published after version ``after`` with the staged state that it follows from.

    Cells in which the run opened and closed nothing keep their earlier folder.
    """
    fact, prior = marts.sales_fact, marts.sales_fact.meta()
    parts = fact.subfolders(folder) if folder else []
    fresh = [f"{folder}/{part}/{cell}" for part in parts for cell in fact.subfolders(f"{folder}/{part}")]
    same = set(plan.replaced)
    if same and fresh:
        written = _read_fact_paths(fact, fresh).where(F.col("update_ts") == dimensions.audit_stamp(run_ts))
        same -= distinct_cells(written, _fact_cell(prior.get("store_buckets", marts.store_buckets)))
    kept = [x for x in fact.paths() if _cell(x) not in plan.replaced - same]
    fresh = [x for x in fresh if _cell(x) not in same]
    return fact.publish(kept + fresh, {
        "store_buckets": marts.store_buckets, **prior, **(meta or {}), "run_ts": run_ts, "runs": prior.get("runs", []) + [run_ts],
        "sales": staged.sales.as_meta(), "features": staged.features.as_meta(), "adjustments": staged.adjustments,
        "repeated_dates": plan.repeated_dates}, base_path=f"{fact.root}/data", after=after)


def refresh_marts(spark: SparkSession, feeds: RawFeeds, marts: MartTables, run_ts: str, run_checks: bool = True,
                  meta: dict | None = None, guard_duplicate_keys: bool = False, close_vanished: bool = False) -> RunResult:
    """Run the marts once at ``run_ts`` (first build or incremental).

    ``meta`` is recorded with the published fact version (for example the
    stream batch that triggered the run).  For ``close_vanished`` see
    :func:`plan_fact_run`.
    """
    before = marts.sales_fact.version() or 0
    staged = fold_feeds(marts, feeds)
    date_dim, _ = publish_dimensions(marts, staged, run_ts)
    plan = plan_fact_run(marts, staged, date_dim, run_ts, guard_duplicate_keys, close_vanished)
    folder = write_fact_run(marts, plan, run_ts)
    result = RunResult(run_ts, publish_fact_run(marts, staged, plan, folder, run_ts, meta, after=before))
    if run_checks:
        checks = check_marts(marts.date_dim.read(), marts.store_dim.read(), marts.fact())
        result.checks = [r.asDict() for r in checks.collect()]
    return result
