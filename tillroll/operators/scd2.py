"""The Type 2 versioned sales fact.

A run computes the desired state of every key (:func:`fact_source`) and
versions it against the fact's current rows: new keys open a version, keys
whose change hash differs close the old version and open a new one, equal
hashes change nothing, and keys absent from the source stay current.  Closed
versions never change.  Keys with a NULL part never match, so such source
rows open a new version on every run.

Row id and change hash follow from the other columns.  They are the widest
columns and do not compress, so they are neither shuffled nor stored but
derived when they are read (:func:`with_digests`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import date_key, record_hash, version_key
from tillroll.operators.dimensions import audit_stamp

KEY = schemas.FACT_KEY
HASHED = KEY + ["weekly_sales"] + schemas.FACT_MEASURES
DIGESTS = ["fact_row_id", "record_hash"]
STORED = [c for c in schemas.FACT_COLUMNS if c not in DIGESTS]


def lookup_date_key(stg_sales: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Sales with their ``date_id``: an inner join on the date, so NULL dates
    match nothing and a date with two flags doubles its rows."""
    dates = date_dim.select(F.col("store_date").alias("sales_date"), "date_id")
    return stg_sales.join(dates, "sales_date", "inner")


def enrich_features(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Sales with the nine factors of their store and week (left join on
    store and date; all NULL when the week has no factors row)."""
    factors = features.select("store_id", "sales_date", *schemas.FACT_MEASURES)
    return sales.join(factors, ["store_id", "sales_date"], "left")


def fact_source(stg_sales: DataFrame, date_dim: DataFrame, features: DataFrame) -> DataFrame:
    """Desired state of the fact: key, sales, the nine factors and a change hash.

    ``features`` holds one row per store and week (see
    :func:`tillroll.operators.staging.latest_features`).  The date dimension
    is bounded by the calendar; Spark broadcasts it after checking its size
    (see :mod:`tillroll.operators.joins`).
    """
    enriched = enrich_features(lookup_date_key(stg_sales, date_dim), features)
    return enriched.select(*KEY, "weekly_sales", *schemas.FACT_MEASURES,
                           record_hash(HASHED).alias("record_hash"))


def key_is_complete(key: list[str] = KEY):
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def open_versions(changed: DataFrame, run_ts: str, key: list[str] = KEY) -> DataFrame:
    """New current versions: a row id from key and run time, all stamps the run's."""
    ts = audit_stamp(run_ts)
    return changed.select(
        version_key(key, run_ts).alias("fact_row_id"),
        *key, "weekly_sales", *schemas.FACT_MEASURES,
        ts.alias("insert_ts"), ts.alias("update_ts"), ts.alias("vrsn_start_date"),
        F.lit(None).cast("timestamp_ntz").alias("vrsn_end_date"),
        F.lit(True).alias("is_current"),
        record_hash(HASHED).alias("record_hash"),
    ).select(*schemas.FACT_COLUMNS)


def scd2_initial(source: DataFrame, run_ts: str) -> DataFrame:
    """First build: every source row becomes a current version."""
    return open_versions(source, run_ts)


def detect_changes(source: DataFrame, current: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Source rows with no current version of equal key and hash."""
    cur = current.select(*key, "record_hash")
    return source.join(cur, key + ["record_hash"], "left_anti")


def expire_versions(current: DataFrame, changed: DataFrame, run_ts: str,
                    key: list[str] = KEY) -> DataFrame:
    """Close current rows whose key changed: end and update time become the
    run time, the flag false, all else is kept."""
    return closed(current.join(changed.select(*key).distinct(), key, "left_semi"), run_ts)


def closed(rows: DataFrame, run_ts: str) -> DataFrame:
    """Current rows as this run closes them."""
    ts = audit_stamp(run_ts)
    return (rows.withColumn("update_ts", ts).withColumn("vrsn_end_date", ts)
            .withColumn("is_current", F.lit(False)).select(*schemas.FACT_COLUMNS))


def version_changeset(new_rows: DataFrame, expired: DataFrame) -> DataFrame:
    """Opened and closed versions together: what a merge applies."""
    return new_rows.unionByName(expired)


def merge_upsert(target: DataFrame, changes: DataFrame, unique_key: str = "fact_row_id") -> DataFrame:
    """Replace target rows that match a change on ``unique_key`` and add the
    rest; nothing is deleted.  A NULL key never matches."""
    kept = target.join(changes.select(unique_key).where(F.col(unique_key).isNotNull()),
                       unique_key, "left_anti")
    return kept.unionByName(changes)


def with_digests(versions: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Versions with their row id and change hash, which follow from key, start and content."""
    return versions.withColumns({
        "fact_row_id": version_key(key, F.col("vrsn_start_date")),
        "record_hash": record_hash(HASHED)}).select(*schemas.FACT_COLUMNS)


def plan_versions(current: DataFrame, source: DataFrame, run_ts: str,
                  key: list[str] = KEY) -> DataFrame:
    """Next state of the fact's live rows in one shuffle.

    Returns every row that is current after this run and every row this run
    closes, with ``is_current`` telling them apart; closed history from
    earlier runs is not touched.  It equals ``detect_changes`` /
    ``expire_versions`` / ``open_versions`` composed, computed in one pass:
    current rows and source rows are shuffled once, together, by key, and
    matched there (see :func:`_match`).

    Rows with an incomplete key never match: source rows always open a
    version and current rows stay as they are.  They carry a salt from their
    own content so that many of them (unparseable ids) spread over all
    partitions instead of forming one hot group.
    """
    both = current.select(*STORED, F.lit(False).alias("_src")).unionByName(
        source.select(*HASHED, F.lit(True).alias("_src")), allowMissingColumns=True)
    both = both.withColumn("_salt", F.when(key_is_complete(key), F.lit(0)).otherwise(F.xxhash64(*STORED, "_src")))
    return _match(both.repartition(*key, "_salt"), [*key, "_salt"], run_ts, key)


def plan_cells(current: DataFrame | None, sales: DataFrame, features: DataFrame, task: Column, n_tasks: int,
               run_ts: str, close_vanished: bool = False) -> DataFrame:
    """:func:`plan_versions` for rows with a complete key, factors looked up in the same shuffle.

    ``sales`` are staged sales with their ``date_id``; ``features`` hold one row
    per store and week.  All rows are dealt by ``task``, a number below
    ``n_tasks`` that follows from store and date, so that a cell can be written
    where its rows lie.
    ``current`` is None for a first build.  With ``close_vanished``, current
    rows whose key no source row equals are closed.
    """
    packed = F.struct(*schemas.FACT_MEASURES).alias("_factors")  # sales rows, most of all, then carry one empty field for nine
    factors = features.select("store_id", date_key("sales_date").alias("date_id"), packed)
    rows = sales.select(*KEY, "weekly_sales", F.lit(True).alias("_src")).unionByName(factors, allowMissingColumns=True)
    if current is not None:
        stored = [c for c in STORED if c not in schemas.FACT_MEASURES]
        rows = rows.unionByName(current.select(*stored, packed, F.lit(False).alias("_src")), allowMissingColumns=True)
    rows = rows.withColumn("_task", task).repartitionById(n_tasks, F.col("_task"))
    week = Window.partitionBy("store_id", "date_id", "_task")
    of_week = F.max(F.when(F.col("_src").isNull(), F.col("_factors"))).over(week)
    rows = rows.withColumn("_of_week", of_week).where(F.col("_src").isNotNull())
    rows = rows.withColumn("_factors", F.when(F.col("_src"), F.col("_of_week")).otherwise(F.col("_factors")))
    rows = rows.withColumns({m: F.col(f"_factors.{m}") for m in schemas.FACT_MEASURES}).drop("_factors", "_of_week")
    if current is None:
        return open_versions(rows, run_ts)
    return _match(rows, ["store_id", "date_id", "dept_id", "_task"], run_ts, KEY, close_vanished)


def _match(both: DataFrame, group: list[str], run_ts: str, key: list[str], close_vanished: bool = False) -> DataFrame:
    """Version source rows (``_src``) against current rows that share their partition.

    A window over the key and all compared columns finds source rows without a
    current twin (they open a version), and a window over the key finds
    current rows that such a row replaces (they close).  Each input row yields
    at most one output row.
    """
    ts, complete = audit_stamp(run_ts), key_is_complete(key)
    compared = [c for c in HASHED if c not in group]
    twin = F.max(~F.col("_src")).over(Window.partitionBy(*group, *compared))
    both = both.withColumn("_opens", F.col("_src") & (~complete | ~twin))
    by_key = Window.partitionBy(*group)
    replaced = F.max("_opens").over(by_key)
    if close_vanished:
        replaced = replaced | ~F.max("_src").over(by_key)
    both = both.withColumn("_replaced", ~F.col("_src") & replaced & complete)

    opens, closes = F.col("_opens"), F.col("_replaced")
    return with_digests(both.where(~F.col("_src") | opens).select(
        *key, "weekly_sales", *schemas.FACT_MEASURES,
        F.when(opens, ts).otherwise(F.col("insert_ts")).alias("insert_ts"),
        F.when(opens | closes, ts).otherwise(F.col("update_ts")).alias("update_ts"),
        F.when(opens, ts).otherwise(F.col("vrsn_start_date")).alias("vrsn_start_date"),
        F.when(closes, ts).when(opens, F.lit(None).cast("timestamp_ntz"))
        .otherwise(F.col("vrsn_end_date")).alias("vrsn_end_date"),
        (opens | ~closes).alias("is_current")), key)


def scd2_incremental(fact: DataFrame, source: DataFrame, run_ts: str,
                     key: list[str] = KEY) -> DataFrame:
    """The whole fact after one incremental run, as a DataFrame.

    Closed versions pass through untouched; the live rows are versioned
    against ``source`` by :func:`plan_versions`.  The marts pipeline stores
    the two parts in separate folders instead, so closed history is never
    rewritten.
    """
    live = plan_versions(current_rows(fact, True), source, run_ts, key)
    return current_rows(fact, False).select(*schemas.FACT_COLUMNS).unionByName(live)


def current_rows(fact: DataFrame, current: bool = True) -> DataFrame:
    """Current (or, with ``current=False``, closed) versions."""
    return fact.where(F.col("is_current") == F.lit(current))
