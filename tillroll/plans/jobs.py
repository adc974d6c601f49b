"""Jobs over a feed folder: each takes ``(spark, feed_dir)`` and returns a DataFrame.

``feed_dir`` holds the raw tables (``dept_sales_raw``, ``store_raw``,
``factor_raw``, ``sales_adjustment``, ``landed_lines``) as Parquet.  Mart
jobs read the marts after the standard replay (a first build over the loads
before September 2022 at 2024-01-01, then an incremental run over all loads
at 2024-01-02); report jobs read the dashboard's detail dataset over those
marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import analytics, dimensions, history, quality, reports, scd2, staging
from tillroll.plans import dashboard, replay
from tillroll.plans.marts import MartTables, refresh_marts, stage_feeds
from tillroll.session import fresh_folder
from tillroll.sources import landing, tables
from tillroll.sources.snapshot import SnapshotTable

RUN_TS = replay.SECOND_RUN.run_ts


def _built(spark: SparkSession, feed_dir: str, runs: list[replay.ScheduledRun]) -> DataFrame:
    """The fact after ``runs`` in a new location, so every run is done."""
    return replay.replay_marts(spark, feed_dir, runs, root=fresh_folder(spark, "build")).fact()


def _marts(spark: SparkSession, feed_dir: str) -> MartTables:
    return replay.marts_after_two_runs(spark, feed_dir)


def _rpt(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = _marts(spark, feed_dir)
    return reports.reporting_dataset(m.fact(), m.date_dim.read(), m.store_dim.read())


def _staged_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Staged sales over all loads, as the last run of the marts left them."""
    return _marts(spark, feed_dir).staged_sales()


# -- staging and dimensions ------------------------------------------------------------
def stage_sales(spark, feed_dir):
    return staging.stage_sales(tables.scan_source(spark, feed_dir, tables.SALES_TABLE),
                               tables.scan_source(spark, feed_dir, tables.ADJUSTMENTS_TABLE))


def stage_stores(spark, feed_dir):
    return staging.stage_stores(tables.scan_source(spark, feed_dir, tables.STORES_TABLE))


def stage_features(spark, feed_dir):
    return staging.stage_features(tables.scan_source(spark, feed_dir, tables.FEATURES_TABLE))


def date_dim(spark, feed_dir):
    return dimensions.date_dim(stage_feeds(tables.read_feeds(spark, feed_dir)).sales, RUN_TS)


def store_dim(spark, feed_dir):
    staged = stage_feeds(tables.read_feeds(spark, feed_dir))
    return dimensions.store_dim(staged.sales, staged.stores, RUN_TS)


# -- the versioned fact ----------------------------------------------------------------
def build_marts_initial(spark, feed_dir):
    return _built(spark, feed_dir, replay.ONE_RUN)


def build_marts_incremental(spark, feed_dir):
    return _built(spark, feed_dir, replay.TWO_RUNS)


def rerun_marts_unchanged(spark, feed_dir):
    return _built(spark, feed_dir, replay.THREE_RUNS)


def current_fact_rows(spark, feed_dir):
    return scd2.current_rows(_marts(spark, feed_dir).fact(), True)


def historical_fact_rows(spark, feed_dir):
    return scd2.current_rows(_marts(spark, feed_dir).fact(), False)


def run_mart_checks(spark, feed_dir):
    m = _marts(spark, feed_dir)
    return quality.check_marts(m.date_dim.read(), m.store_dim.read(), m.fact())


def check_scd2_integrity(spark, feed_dir):
    return quality.check_scd2_integrity(_marts(spark, feed_dir).fact())


def null_key_facts(spark, feed_dir):
    return quality.null_key_facts(_marts(spark, feed_dir).fact())


def duplicate_date_keys(spark, feed_dir):
    return quality.duplicate_date_keys(_marts(spark, feed_dir).date_dim.read())


def feature_key_repeats(spark, feed_dir):
    return quality.feature_key_repeats(stage_features(spark, feed_dir))


def raw_duplicate_rows(spark, feed_dir):
    return quality.raw_duplicate_rows(tables.scan_source(spark, feed_dir, tables.SALES_TABLE))


def raw_load_audit(spark, feed_dir):
    return quality.raw_load_audit(tables.scan_source(spark, feed_dir, tables.SALES_TABLE))


def scd_summary(spark, feed_dir):
    m = _marts(spark, feed_dir)
    return reports.scd_summary(m.fact(), m.store_dim.read())


def fact_history(spark, feed_dir):
    return reports.fact_history(_marts(spark, feed_dir).pair_versions(1, 1), 1, 1, 50)


# -- dashboard ----------------------------------------------------------------------------
def reporting_dataset(spark, feed_dir):
    return _rpt(spark, feed_dir)


def filter_report(spark, feed_dir):
    return reports.filter_report(_rpt(spark, feed_dir), store_id=1, is_holiday=True)


REPORT_FILTER_SETS = {"a": {"store_id": 1, "is_holiday": True}, "b": {"dept_id": 100},
                      "c": {"store_size": 0}}


def report_has_rows(spark, feed_dir):
    return reports.report_has_rows(_rpt(spark, feed_dir), REPORT_FILTER_SETS)


def store_options(spark, feed_dir):
    return reports.store_options(_marts(spark, feed_dir).fact())


def dept_options(spark, feed_dir):
    return reports.dept_options(_marts(spark, feed_dir).fact())


def store_size_options(spark, feed_dir):
    return reports.store_size_options(_marts(spark, feed_dir).store_dim.read())


def kpis(spark, feed_dir):
    return reports.kpis(_rpt(spark, feed_dir))


def sales_trend(spark, feed_dir):
    return reports.sales_trend(_rpt(spark, feed_dir))


def sales_by_store(spark, feed_dir):
    return reports.sales_by_store(_rpt(spark, feed_dir))


def sales_by_dept(spark, feed_dir):
    return reports.sales_by_dept(_rpt(spark, feed_dir))


def sales_by_holiday(spark, feed_dir):
    return reports.sales_by_holiday(_rpt(spark, feed_dir))


def sales_by_store_type(spark, feed_dir):
    return reports.sales_by_store_type(_rpt(spark, feed_dir))


def sales_by_year(spark, feed_dir):
    return reports.sales_by_year(_rpt(spark, feed_dir))


def sales_by_month(spark, feed_dir):
    return reports.sales_by_month(_rpt(spark, feed_dir))


def sales_by_date(spark, feed_dir):
    return reports.sales_by_date(_rpt(spark, feed_dir))


def sales_by_type_month(spark, feed_dir):
    return reports.sales_by_type_month(_rpt(spark, feed_dir))


def fuel_by_year_type(spark, feed_dir):
    return reports.fuel_by_year_type(_rpt(spark, feed_dir))


def sales_by_store_size(spark, feed_dir):
    return reports.sales_by_store_size(_rpt(spark, feed_dir))


def markdown_impact(spark, feed_dir):
    return reports.markdown_impact(_rpt(spark, feed_dir))


def ordered_report(spark, feed_dir):
    return reports.ordered_report(_rpt(spark, feed_dir))


def sales_vs_fuel_price(spark, feed_dir):
    return reports.factor_points(_rpt(spark, feed_dir), "fuel_price", "store_type")


def sales_vs_temperature(spark, feed_dir):
    return reports.factor_points(_rpt(spark, feed_dir), "temperature", "year")


def sales_vs_cpi(spark, feed_dir):
    return reports.factor_points(_rpt(spark, feed_dir), "cpi", "store_type")


def sales_vs_unemployment(spark, feed_dir):
    return reports.factor_points(_rpt(spark, feed_dir), "unemployment", "store_type")


# -- analyses -----------------------------------------------------------------------------
AS_OF = "2024-01-01 12:00:00"


def fact_as_of(spark, feed_dir):
    return history.fact_as_of(_marts(spark, feed_dir).fact(), AS_OF)


def version_change_log(spark, feed_dir):
    return history.version_change_log(_marts(spark, feed_dir).fact())


def features_coverage(spark, feed_dir):
    return analytics.features_coverage(_marts(spark, feed_dir).fact())


def holiday_uplift(spark, feed_dir):
    return analytics.holiday_uplift(_rpt(spark, feed_dir))


def store_attribute_changes(spark, feed_dir):
    return analytics.store_attribute_changes(
        tables.scan_source(spark, feed_dir, tables.STORES_TABLE))


def late_arrivals(spark, feed_dir):
    return analytics.late_arrivals(tables.scan_source(spark, feed_dir, tables.SALES_TABLE))


def sales_week_over_week(spark, feed_dir):
    return analytics.sales_week_over_week(_staged_sales(spark, feed_dir))


def rolling_sales_4wk(spark, feed_dir):
    return analytics.rolling_sales_4wk(_staged_sales(spark, feed_dir))


def store_rank_by_year(spark, feed_dir):
    return analytics.store_rank_by_year(_rpt(spark, feed_dir))


def dept_share_of_store(spark, feed_dir):
    return analytics.dept_share_of_store(_rpt(spark, feed_dir))


def sales_rollup(spark, feed_dir):
    return analytics.sales_rollup(_rpt(spark, feed_dir))


def sales_anomalies(spark, feed_dir):
    return analytics.sales_anomalies(_staged_sales(spark, feed_dir))


def factor_correlation(spark, feed_dir):
    return analytics.factor_correlation(_rpt(spark, feed_dir))


def factor_sales_regression(spark, feed_dir):
    return analytics.factor_sales_regression(_rpt(spark, feed_dir))


def approx_distinct_pairs_by_week(spark, feed_dir):
    return analytics.approx_distinct_pairs_by_week(_staged_sales(spark, feed_dir))


def approx_sales_quantiles(spark, feed_dir):
    return analytics.approx_sales_quantiles(_rpt(spark, feed_dir))


def approx_top_departments(spark, feed_dir):
    return analytics.top_departments(_rpt(spark, feed_dir), 0.03)


# -- ingestion ----------------------------------------------------------------------------
LOAD_TS = "2023-01-10 00:00:00"
_RAW_OF_FEED = {"sales": (tables.SALES_TABLE, schemas.SALES_RAW),
                "stores": (tables.STORES_TABLE, schemas.STORES_RAW),
                "features": (tables.FEATURES_TABLE, schemas.FEATURES_RAW)}


def ingest_feed(spark: SparkSession, feed_dir: str, feed_name: str, warehouse: str | None = None):
    """Load the landed files of one feed into a raw table that starts as the
    feed folder's raw table (referenced, not copied)."""
    warehouse = warehouse or fresh_folder(spark, "ingest")
    table, schema = _RAW_OF_FEED[feed_name]
    raw = SnapshotTable(spark, f"{warehouse}/{table}", schema)
    if not raw.exists():
        raw.adopt([f"{feed_dir.rstrip('/')}/{table}.parquet"])
    quarantine = SnapshotTable(spark, f"{warehouse}/rejected_lines", schemas.REJECTS)
    lines = tables.scan_source(spark, feed_dir, tables.LANDED_TABLE)
    return landing.ingest_landed_lines(lines, landing.FEEDS[feed_name], raw, quarantine, LOAD_TS), \
        quarantine


def ingest_sales_files(spark, feed_dir):
    return ingest_feed(spark, feed_dir, "sales")[0].appended


def ingest_store_files(spark, feed_dir):
    return ingest_feed(spark, feed_dir, "stores")[0].appended


def ingest_factor_files(spark, feed_dir):
    return ingest_feed(spark, feed_dir, "features")[0].appended


def ingest_rejects(spark, feed_dir):
    warehouse = fresh_folder(spark, "ingest")
    quarantine = None
    for name in ("sales", "stores", "features"):
        _, quarantine = ingest_feed(spark, feed_dir, name, warehouse)
    return landing.read_quarantine(quarantine)


def refresh_from_landed_files(spark, feed_dir):
    """The fact after two runs, ingestion of the landed files and a third run over all raw rows."""
    marts = replay.replay_marts(spark, feed_dir, replay.TWO_RUNS, root=fresh_folder(spark, "build"))
    warehouse = fresh_folder(spark, "ingest")
    for name in _RAW_OF_FEED:
        ingest_feed(spark, feed_dir, name, warehouse)
    sales, stores, features = (SnapshotTable(spark, f"{warehouse}/{table}", schema).read()
                               for table, schema in _RAW_OF_FEED.values())
    feeds = tables.RawFeeds(sales, stores, features, tables.scan_source(spark, feed_dir, tables.ADJUSTMENTS_TABLE))
    refresh_marts(spark, feeds, marts, replay.THIRD_RUN.run_ts)
    return marts.fact()


def withdraw_sales_load(spark, feed_dir):
    """The fact after two runs, then a third without the sales rows of the latest load date."""
    marts = replay.replay_marts(spark, feed_dir, replay.TWO_RUNS, root=fresh_folder(spark, "build"))
    raw = SnapshotTable(spark, f"{fresh_folder(spark, 'withdrawn')}/{tables.SALES_TABLE}", schemas.SALES_RAW)
    raw.adopt([f"{feed_dir.rstrip('/')}/{tables.SALES_TABLE}.parquet"])
    latest = raw.read().agg(F.to_date(F.max("load_ts"))).first()[0]
    landing.withdraw_loads(raw, F.to_date("load_ts") == F.lit(latest))
    feeds = tables.read_feeds(spark, feed_dir)
    feeds.sales = raw.read()
    refresh_marts(spark, feeds, marts, replay.THIRD_RUN.run_ts, close_vanished=True)
    return marts.fact()


def sales_revision_history(spark, feed_dir):
    return history.sales_revision_history(
        staging.type_sales(tables.scan_source(spark, feed_dir, tables.SALES_TABLE)),
        tables.scan_source(spark, feed_dir, tables.ADJUSTMENTS_TABLE))


def fill_factor_gaps(spark, feed_dir):
    return analytics.fill_factor_gaps(_staged_sales(spark, feed_dir), staging.latest_features(stage_features(spark, feed_dir)))


# -- dashboard refresh, forecast and clusters ---------------------------------------------
def dashboard_render(spark, feed_dir):
    return dashboard.refresh_dashboard(spark, _marts(spark, feed_dir), store_id=1, is_holiday=True).panels


def dashboard_data(spark, feed_dir):
    return dashboard.refresh_dashboard(spark, _marts(spark, feed_dir)).panels


def kpis_by_selection(spark, feed_dir):
    return reports.kpis_by_selection(_rpt(spark, feed_dir))


def weekly_sales_forecast(spark, feed_dir):
    from tillroll.operators import forecast
    return forecast.forecast_weeks(_staged_sales(spark, feed_dir), horizon=4)


def store_clusters(spark, feed_dir):
    from tillroll.operators import clusters
    return clusters.store_clusters(_staged_sales(spark, feed_dir), k=3)


def store_week_totals(spark, feed_dir):
    return analytics.store_week_totals(_staged_sales(spark, feed_dir))


def sales_year_over_year(spark, feed_dir):
    return analytics.sales_year_over_year(_staged_sales(spark, feed_dir))


def markdown_lift(spark, feed_dir):
    return analytics.markdown_lift(_rpt(spark, feed_dir))


def store_feed_gaps(spark, feed_dir):
    return quality.store_feed_gaps(_staged_sales(spark, feed_dir), stage_stores(spark, feed_dir))


def reconcile_sales_layers(spark, feed_dir):
    return quality.reconcile_sales_layers(tables.scan_source(spark, feed_dir, tables.SALES_TABLE),
                                          _staged_sales(spark, feed_dir), _marts(spark, feed_dir).fact(),
                                          _rpt(spark, feed_dir))


def factor_lag_effects(spark, feed_dir):
    return analytics.factor_lag_effects(_rpt(spark, feed_dir), staging.latest_features(stage_features(spark, feed_dir)))


def missing_sales_weeks(spark, feed_dir):
    return analytics.missing_sales_weeks(_staged_sales(spark, feed_dir))
