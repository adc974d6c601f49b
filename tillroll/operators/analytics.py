"""Analyses over staged sales and the detail dataset: windows over each
department's weekly series, rankings, shares, roll-ups, statistics and
approximate aggregates.

Windows are partitioned by store, by department series or by tied values, or
run over the calendar, so no window partition grows with the number of stores.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.joins import attach_totals
from tillroll.operators.ordering import number_rows
from tillroll.operators.reports import mean, total
from tillroll.operators.scd2 import current_rows
from tillroll.operators.staging import type_sales, type_stores

FACTORS = ["fuel_price", "temperature", "cpi", "unemployment"]


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def sales_week_over_week(stg_sales: DataFrame) -> DataFrame:
    """Each department-week against the same department exactly one week earlier.

    Only sales 7 days earlier count, whatever other dates lie between; after a
    gap the previous sales are NULL rather than an older week's.
    """
    rows = _complete(stg_sales, schemas.SALES_KEY)
    w = (Window.partitionBy("store_id", "dept_id").orderBy(F.unix_date("sales_date"))
         .rangeBetween(-7, -7))
    prev_sales = F.max("weekly_sales").over(w)
    out = rows.select("store_id", "dept_id", "sales_date", "weekly_sales",
                      prev_sales.alias("prev_sales"))
    return out.withColumn("change", (F.col("weekly_sales") - F.col("prev_sales")).cast("decimal(19,0)"))


def rolling_sales_4wk(stg_sales: DataFrame) -> DataFrame:
    """Four-week moving total by calendar range (this week and 21 days back).

    Missing weeks are not filled: the frame is a range of days, so a gap
    simply leaves fewer rows in it.
    """
    rows = _complete(stg_sales, schemas.SALES_KEY)
    w = (Window.partitionBy("store_id", "dept_id").orderBy(F.unix_date("sales_date"))
         .rangeBetween(-21, 0))
    return rows.select("store_id", "dept_id", "sales_date",
                       F.coalesce(F.sum("weekly_sales").over(w), F.lit(0)).cast("bigint")
                       .alias("sales_4wk"),
                       F.count("*").over(w).cast("bigint").alias("weeks_present"))


def store_rank_by_year(rpt: DataFrame) -> DataFrame:
    """Stores ranked by yearly sales; ties share a rank and leave gaps."""
    yearly = (_complete(rpt, ["store_id"]).groupBy("year", "store_id")
              .agg(total().alias("weekly_sales")))
    placed = number_rows(yearly, ["year"], [F.col("weekly_sales").desc()], "_place")
    ties = Window.partitionBy("year", "weekly_sales")
    return placed.select("year", "store_id", "weekly_sales",
                         F.min("_place").over(ties).cast("int").alias("sales_rank"))


def dept_share_of_store(rpt: DataFrame) -> DataFrame:
    """Each department's share of its store's sales (returns included)."""
    grouped = (_complete(rpt, ["store_id", "dept_id"]).groupBy("store_id", "dept_id")
               .agg(total().alias("weekly_sales")))
    store_total = F.sum("weekly_sales").over(Window.partitionBy("store_id"))
    return grouped.select("store_id", "dept_id", "weekly_sales",
                          F.try_divide(F.col("weekly_sales").cast("double"),
                                       store_total.cast("double")).alias("share"))


_LEVELS = {0: "dept", 1: "store", 3: "type", 7: "all"}


def sales_rollup(rpt: DataFrame) -> DataFrame:
    """Totals per department, store, store type and overall, in one roll-up."""
    rows = _complete(rpt, ["store_type", "store_id", "dept_id"])
    rolled = rows.rollup("store_type", "store_id", "dept_id").agg(
        total().alias("weekly_sales"), F.grouping_id().alias("_g"))
    level = reduce(lambda acc, kv: acc.when(F.col("_g") == kv[0], F.lit(kv[1])),
                   list(_LEVELS.items())[1:],
                   F.when(F.col("_g") == 0, F.lit(_LEVELS[0])))
    return rolled.select(level.alias("level"), "store_type", "store_id", "dept_id", "weekly_sales")


def holiday_uplift(rpt: DataFrame) -> DataFrame:
    """Mean sales in holiday weeks relative to other weeks, per store type."""
    rows = _complete(rpt, ["store_type", "weekly_sales"])
    h = mean(F.when(F.col("is_holiday"), F.col("weekly_sales")))
    o = mean(F.when(~F.col("is_holiday"), F.col("weekly_sales")))
    g = rows.groupBy("store_type").agg(h.alias("holiday_mean"), o.alias("other_mean"))
    return g.withColumn("uplift", F.try_divide(F.col("holiday_mean"), F.col("other_mean")) - 1)


def features_coverage(fact: DataFrame) -> DataFrame:
    """Per store, current fact rows without any external factor."""
    rows = _complete(current_rows(fact), ["store_id"])
    none = F.lit(True)
    for m in schemas.FACT_MEASURES:
        none = none & F.col(m).isNull()
    g = rows.groupBy("store_id").agg(F.count("*").cast("bigint").alias("fact_rows"),
                                     F.count_if(none).cast("bigint").alias("rows_without_factors"))
    return g.withColumn("share_without", F.col("rows_without_factors") / F.col("fact_rows"))


def store_attribute_changes(stores_raw: DataFrame) -> DataFrame:
    """Type 1 change events of the store feed, with old and new values.

    Rows of a store are ordered by load time, file name, type and size (NULL
    first); a row is a change when its (type, size) differs from the previous
    row's, NULL equal to NULL.
    """
    rows = _complete(type_stores(stores_raw), ["store_id"])
    w = Window.partitionBy("store_id").orderBy(
        "load_ts", "source_file_name", F.col("store_type").asc_nulls_first(),
        F.col("store_size").asc_nulls_first())
    prev = rows.select("store_id", "load_ts", "store_type", "store_size",
                       F.lag("store_type").over(w).alias("old_type"),
                       F.lag("store_size").over(w).alias("old_size"),
                       F.row_number().over(w).alias("_n"))
    changed = (F.col("_n") > 1) & ~(F.col("store_type").eqNullSafe(F.col("old_type"))
                                    & F.col("store_size").eqNullSafe(F.col("old_size")))
    return prev.where(changed).select(
        "store_id", F.col("load_ts").alias("changed_at"), "old_type",
        F.col("store_type").alias("new_type"), "old_size", F.col("store_size").alias("new_size"))


def late_arrivals(sales_raw: DataFrame, late_days: int = 10) -> DataFrame:
    """Rows that arrived more than ``late_days`` after their week, per week.

    Rows loaded on the table's earliest load date (the initial back-fill) are
    left out.  The earliest date is one global aggregate attached to every row.
    """
    typed = type_sales(sales_raw).where(F.col("sales_date").isNotNull())
    first = sales_raw.agg(F.min(F.to_date("load_ts")).alias("_first"))
    rows = attach_totals(typed, first).where(F.to_date("load_ts") != F.col("_first"))
    deadline = F.col("sales_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {late_days} DAYS")
    late = rows.where(F.col("load_ts") > deadline)
    return late.groupBy("sales_date").agg(
        F.count("*").cast("bigint").alias("late_rows"),
        F.count_distinct("store_id", "dept_id").cast("bigint").alias("late_keys"),
        F.max(F.date_diff(F.to_date("load_ts"), "sales_date")).cast("int").alias("max_delay_days"))


def sales_anomalies(stg_sales: DataFrame, min_weeks: int = 8, threshold: float = 3.0) -> DataFrame:
    """Department-weeks more than ``threshold`` population standard deviations
    from that department's own mean (series of at least ``min_weeks``)."""
    rows = _complete(stg_sales, schemas.SALES_KEY + ["weekly_sales"])
    w = Window.partitionBy("store_id", "dept_id")
    v = F.col("weekly_sales").cast("double")
    stats = rows.select("store_id", "dept_id", "sales_date", "weekly_sales",
                        F.count("*").over(w).alias("_n"),
                        (F.sum(F.col("weekly_sales")).over(w).cast("double")
                         / F.count("*").over(w)).alias("_mean"),
                        F.stddev_pop(v).over(w).alias("_sd"))
    dev = v - F.col("_mean")
    return (stats.where((F.col("_n") >= min_weeks) & (F.col("_sd") > 0)
                        & (F.abs(dev) > threshold * F.col("_sd")))
            .select("store_id", "dept_id", "sales_date", "weekly_sales",
                    (dev / F.col("_sd")).alias("z")))


def _correlations(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per store type, the pairs and Pearson correlation of each column with weekly sales.

    One grouped pass adds ``<column>_n`` and ``<column>_r``; the correlation is
    NULL for fewer than two pairs or without variance.
    """
    y = F.col("weekly_sales").cast("double")
    aggs = []
    for f in columns:
        both = F.col(f).isNotNull() & F.col("weekly_sales").isNotNull()
        x = F.when(both, F.col(f).cast("double"))
        yy = F.when(both, y)
        spread = F.stddev_pop(x) * F.stddev_pop(yy)
        aggs += [F.count_if(both).cast("bigint").alias(f"{f}_n"),
                 F.try_divide(F.covar_pop(x, yy), spread).alias(f"{f}_r")]
    return rows.groupBy("store_type").agg(*aggs)


def factor_correlation(rpt: DataFrame) -> DataFrame:
    """Pearson correlation of each factor with weekly sales, per store type."""
    found = _correlations(_complete(rpt, ["store_type"]), FACTORS)
    return found.select("store_type", F.inline(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f"{f}_n").alias("n"), F.col(f"{f}_r").alias("pearson_r"))
        for f in FACTORS])))


def factor_lag_effects(rpt: DataFrame, features: DataFrame, lags: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """Correlation of weekly sales with each factor some weeks earlier, per store type.

    ``features`` holds one row per store and week, so all departments of a
    store's week meet the same factors.  Their sales are summed up first, and only one
    row per store and week is joined and compared for each lag.  A week without
    factors gives no pair.  Factors are taken relative to their mean over all
    weeks, which leaves the correlation as it is and loses no digits in the sums.
    """
    y = F.col("weekly_sales").cast("double")
    weeks = _complete(rpt, ["store_type"]).groupBy("store_type", "store_id", "store_date").agg(
        F.count(y).alias("_n"), F.sum(y).alias("_y"), F.sum(y * y).alias("_yy"), F.min(y).alias("_low"), F.max(y).alias("_high"))
    weeks = weeks.withColumn("lag_weeks", F.explode(F.array(*map(F.lit, lags)))).withColumn(
        "sales_date", F.date_sub("store_date", 7 * F.col("lag_weeks")))
    factors = features.select("store_id", "sales_date", *[F.col(f).cast("double").alias(f) for f in FACTORS])
    means = factors.agg(*[F.avg(f).alias(f"{f}_mean") for f in FACTORS])
    factors = factors.crossJoin(F.broadcast(means)).select(
        "store_id", "sales_date", *[(F.col(f) - F.col(f"{f}_mean")).alias(f) for f in FACTORS])
    pairs = weeks.join(factors, ["store_id", "sales_date"], "left").select(
        "store_type", "lag_weeks", "_n", "_y", "_yy", "_low", "_high",
        F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("_x")) for f in FACTORS])))
    x, n, known = F.col("_x"), F.col("_n"), F.col("_x").isNotNull() & (F.col("_n") > 0)
    of_pairs = lambda value: F.when(known, value)
    sums = pairs.groupBy("store_type", "factor", "lag_weeks").agg(
        F.coalesce(F.sum(of_pairs(n)), F.lit(0)).cast("bigint").alias("n"),
        F.sum(of_pairs(n * x)).alias("_sx"), F.sum(of_pairs(n * x * x)).alias("_sxx"), F.sum(of_pairs(x * F.col("_y"))).alias("_sxy"),
        F.sum(of_pairs(F.col("_y"))).alias("_sy"), F.sum(of_pairs(F.col("_yy"))).alias("_syy"),
        ((F.min(of_pairs(x)) < F.max(of_pairs(x))) & (F.min(of_pairs(F.col("_low"))) < F.max(of_pairs(F.col("_high"))))).alias("_varies"))
    spread = F.sqrt(F.expr("greatest(n * _sxx - _sx * _sx, 0)")) * F.sqrt(F.expr("greatest(n * _syy - _sy * _sy, 0)"))
    return sums.select("store_type", "factor", "lag_weeks", "n",
                       F.when(F.col("_varies"), F.try_divide(F.expr("n * _sxy - _sx * _sy"), spread)).alias("pearson_r"))


def missing_sales_weeks(stg_sales: DataFrame) -> DataFrame:
    """Gaps in each department's history: weeks on which others have sales and it has no row.

    The calendar is every date with a staged row, numbered in order; it is
    bounded by time, not by stores.  Weeks before a department's first or
    after its last row are no gap.
    """
    rows = _complete(stg_sales, schemas.SALES_KEY).select(*schemas.SALES_KEY)
    in_order = Window.orderBy("sales_date")
    calendar = rows.select("sales_date").distinct().select(
        "sales_date", F.row_number().over(in_order).alias("_n"),
        F.lag("sales_date").over(in_order).alias("_before"), F.lead("sales_date").over(in_order).alias("_after"))
    series = Window.partitionBy("store_id", "dept_id").orderBy("sales_date")
    steps = rows.join(calendar, "sales_date").select(
        "store_id", "dept_id", F.lag("_after").over(series).alias("gap_start"), F.col("_before").alias("gap_end"),
        (F.col("_n") - F.lag("_n").over(series) - 1).cast("bigint").alias("missing_weeks"))
    return steps.where(F.col("missing_weeks") > 0)


_TERMS = ["intercept"] + FACTORS

# A pivot of the Cholesky factorisation below this fraction of its diagonal
# entry means the factors are (numerically) collinear: the fit is not unique.
_SINGULAR = 1e-10


def _cholesky_solve(df: DataFrame, k: int) -> DataFrame:
    """Solve ``A x = b`` per row, for symmetric ``A`` in columns ``c_i_j``
    (``i <= j``) and ``b`` in ``c_i_y``, as column expressions.

    Adds ``b_0 .. b_{k-1}`` and ``_ok`` (false when ``A`` is singular).
    """
    a = lambda i, j: F.col(f"c_{min(i, j)}_{max(i, j)}")
    ok = F.lit(True)
    for i in range(k):
        pivot = a(i, i) - sum((F.col(f"l_{i}_{m}") ** 2 for m in range(i)), F.lit(0.0))
        ok = ok & (pivot > F.lit(_SINGULAR) * a(i, i))
        df = df.withColumn(f"l_{i}_{i}", F.sqrt(F.greatest(pivot, F.lit(0.0))))
        for j in range(i + 1, k):
            num = a(j, i) - sum((F.col(f"l_{j}_{m}") * F.col(f"l_{i}_{m}") for m in range(i)),
                                F.lit(0.0))
            df = df.withColumn(f"l_{j}_{i}", F.try_divide(num, F.col(f"l_{i}_{i}")))
    for i in range(k):
        num = F.col(f"c_{i}_y") - sum((F.col(f"l_{i}_{m}") * F.col(f"z_{m}") for m in range(i)),
                                      F.lit(0.0))
        df = df.withColumn(f"z_{i}", F.try_divide(num, F.col(f"l_{i}_{i}")))
    for i in reversed(range(k)):
        num = F.col(f"z_{i}") - sum((F.col(f"l_{m}_{i}") * F.col(f"b_{m}") for m in range(i + 1, k)),
                                    F.lit(0.0))
        df = df.withColumn(f"b_{i}", F.try_divide(num, F.col(f"l_{i}_{i}")))
    return df.withColumn("_ok", ok)


def factor_sales_regression(rpt: DataFrame, min_rows: int = 5) -> DataFrame:
    """Ordinary least squares of weekly sales on the four factors, per store type.

    One grouped aggregation computes, per type, the means and the population
    covariances of factors and sales (Spark's covariance aggregates are
    numerically stable and merge partial results across partitions).  The
    centred normal equations ``Cov(X) b = Cov(X, y)`` of each type are then
    solved by a Cholesky factorisation written as column expressions, so no
    row leaves the JVM.  Coefficients are NULL below ``min_rows``
    observations or when the fit is not unique.
    """
    k = len(FACTORS)
    rows = _complete(rpt, ["store_type", "weekly_sales"] + FACTORS).select(
        "store_type", F.col("weekly_sales").cast("double").alias("y"),
        *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(FACTORS)])
    moments = rows.groupBy("store_type").agg(
        F.count("*").alias("n"), F.avg("y").alias("m_y"),
        *[F.avg(f"x{i}").alias(f"m_{i}") for i in range(k)],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c_{i}_{j}") for i in range(k) for j in range(i, k)],
        *[F.covar_pop(f"x{i}", "y").alias(f"c_{i}_y") for i in range(k)])
    solved = _cholesky_solve(moments, k)
    fit = F.col("_ok") & (F.col("n") >= min_rows)
    intercept = F.col("m_y") - sum((F.col(f"b_{i}") * F.col(f"m_{i}") for i in range(k)), F.lit(0.0))
    terms = [(_TERMS[0], intercept)] + [(FACTORS[i], F.col(f"b_{i}")) for i in range(k)]
    coefficients = F.array(*[F.struct(F.lit(name).alias("term"),
                                      F.when(fit, value).cast("double").alias("coefficient"))
                             for name, value in terms])
    return (solved.select("store_type", F.col("n").cast("bigint").alias("n"),
                          F.explode(coefficients).alias("_t"))
            .select("store_type", "_t.term", "_t.coefficient", "n"))


def approx_distinct_pairs_by_week(stg_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct complete (store, department) pairs per week.

    HyperLogLog++ sketches merge across partitions, so the estimate needs one
    pass and bounded memory per week; ``rsd`` 0.01 keeps estimates well within
    5% of the exact count.
    """
    rows = stg_sales.where(F.col("sales_date").isNotNull())
    pair = F.when(F.col("store_id").isNotNull() & F.col("dept_id").isNotNull(),
                  F.struct("store_id", "dept_id"))
    return rows.groupBy("sales_date").agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("approx_pairs"))


def approx_sales_quantiles(rpt: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly sales per store type.

    The Greenwald-Khanna summary returns observed values whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    rows = _complete(rpt, ["store_type", "weekly_sales"])
    q = F.percentile_approx(F.col("weekly_sales").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = rows.groupBy("store_type").agg(q.alias("_q"))
    return g.select("store_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def top_departments(rpt: DataFrame, min_share: float = 0.03) -> DataFrame:
    """Departments holding at least ``min_share`` of all positive sales.

    One grouped pass (partially aggregated before the shuffle) yields each
    department's exact total; the grand total is the sum of those few rows.
    """
    rows = rpt.where(F.col("dept_id").isNotNull() & (F.col("weekly_sales") > 0))
    grouped = rows.groupBy("dept_id").agg(F.sum("weekly_sales").alias("_s"))
    totals = grouped.agg(F.sum("_s").alias("_t"))
    shares = attach_totals(grouped, totals).select(
        "dept_id", (F.col("_s").cast("double") / F.col("_t").cast("double")).alias("est_share"))
    return shares.where(F.col("est_share") >= min_share)


def store_week_totals(stg_sales: DataFrame) -> DataFrame:
    """Sales per store and week over staged sales, with the number of staged
    department rows (NULL sales and NULL departments included)."""
    rows = _complete(stg_sales, ["store_id", "sales_date"])
    return rows.groupBy("store_id", "sales_date").agg(
        total().alias("weekly_sales"), F.count("*").cast("bigint").alias("dept_count"))


def sales_year_over_year(stg_sales: DataFrame) -> DataFrame:
    """Each department-week against the same department 52 weeks (364 days)
    earlier, so holiday weeks meet their own week of the previous year.

    The earlier week is found with a range frame of exactly 364 days back
    over the department's series; it is NULL when that week is absent.
    """
    rows = _complete(stg_sales, schemas.SALES_KEY)
    day = F.unix_date("sales_date")
    w = Window.partitionBy("store_id", "dept_id").orderBy(day).rangeBetween(-364, -364)
    prev = F.max("weekly_sales").over(w)
    out = rows.select("store_id", "dept_id", "sales_date", "weekly_sales",
                      prev.alias("prev_year_sales"))
    return out.withColumn(
        "change", (F.col("weekly_sales") - F.col("prev_year_sales")).cast("decimal(19,0)")
    ).withColumn(
        "pct_change", F.try_divide(F.col("change").cast("double"),
                                   F.abs(F.col("prev_year_sales")).cast("double")))


def markdown_lift(rpt: DataFrame) -> DataFrame:
    """Mean weekly sales of detail rows with a reported markdown against rows
    without it, per store type and markdown column, in one aggregation pass.

    ``lift`` is ``mean_with / mean_without - 1``, NULL when either mean is
    missing or the mean without is 0.
    """
    rows = _complete(rpt, ["store_type", "weekly_sales"])
    marks = [f"markdown{i}" for i in range(1, 6)]
    aggs = []
    for m in marks:
        has = F.col(m).isNotNull()
        aggs += [F.count_if(has).alias(f"{m}_n"),
                 mean(F.when(has, F.col("weekly_sales"))).alias(f"{m}_with"),
                 mean(F.when(~has, F.col("weekly_sales"))).alias(f"{m}_without")]
    g = rows.groupBy("store_type").agg(*aggs)
    per_mark = F.array(*[F.struct(F.lit(m).alias("markdown"),
                                  F.col(f"{m}_n").cast("bigint").alias("weeks_with"),
                                  F.col(f"{m}_with").alias("mean_with"),
                                  F.col(f"{m}_without").alias("mean_without")) for m in marks])
    out = g.select("store_type", F.explode(per_mark).alias("_m")).select("store_type", "_m.*")
    return out.withColumn("lift", F.try_divide(F.col("mean_with"), F.col("mean_without")) - 1)


def fill_factor_gaps(stg_sales: DataFrame, features: DataFrame) -> DataFrame:
    """The last known value of each factor, and the week it is for, for every store-week with sales.

    ``features`` holds one row per store and week.  Weeks without sales count
    as sources; nothing is taken from later weeks.  A store's window is bounded
    by the calendar.
    """
    week = ["store_id", "sales_date"]
    sold = _complete(stg_sales, week).select(*week, F.lit(True).alias("_sold")).distinct()
    rows = sold.join(_complete(features, week).select(*week, *FACTORS), week, "full")
    so_far = Window.partitionBy("store_id").orderBy("sales_date")
    known = {f: F.last(F.when(F.col(f).isNotNull(), F.struct(F.col(f).alias("value"), F.col("sales_date").alias("date"))), True).over(so_far)
             for f in FACTORS}
    filled = rows.select(*week, "_sold", *[known[f].alias(f) for f in FACTORS]).where("_sold")
    return filled.select(*week, *[F.col(f"{f}.{part}").alias(name) for f in FACTORS for part, name in (("value", f), ("date", f"{f}_date"))])
