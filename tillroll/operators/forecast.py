"""Weekly sales forecast per store and department.

A multiplicative seasonal model fitted per (store, department) series with
grouped aggregations and windows only:

* the seasonal index of a week of the year is the series' mean sales in that
  week over its overall mean, shrunk towards 1 when the week was seen rarely;
  fixed-week holidays fall into their own weeks, so their uplift is part of
  the index;
* the level is the mean deseasonalised sales of the series' last
  ``level_weeks`` observed weeks;
* the forecast of a future week is level times that week's index.

:func:`backtest` holds out the last weeks of the history, forecasts them from
the weeks before, and reports the weighted absolute percentage error of the
model and of the seasonal-naive forecast (the same week one year earlier).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas

PAIR = ["store_id", "dept_id"]


def _history(stg_sales: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in schemas.SALES_KEY + ["weekly_sales"]:
        cond = cond & F.col(c).isNotNull()
    return stg_sales.where(cond).select(*PAIR, "sales_date",
                                        F.col("weekly_sales").cast("double").alias("y"),
                                        F.weekofyear("sales_date").alias("woy"))


def fit_seasonal_model(history: DataFrame, level_weeks: int = 8, shrink: float = 1.0):
    """Per-series seasonal indices and level (two small DataFrames)."""
    stats = history.groupBy(*PAIR).agg(F.avg("y").alias("mu"), F.max("sales_date").alias("last"))
    weekly = history.groupBy(*PAIR, "woy").agg(F.avg("y").alias("wy"), F.count("*").alias("nw"))
    index = weekly.join(stats, PAIR).select(
        *PAIR, "woy",
        ((F.col("nw") * F.try_divide(F.col("wy"), F.col("mu")) + F.lit(shrink))
         / (F.col("nw") + F.lit(shrink))).alias("season"))
    recent = Window.partitionBy(*PAIR).orderBy(F.col("sales_date").desc())
    deseason = (history.join(index, PAIR + ["woy"])
                .withColumn("_r", F.row_number().over(recent))
                .where(F.col("_r") <= level_weeks)
                .groupBy(*PAIR).agg(F.avg(F.try_divide(F.col("y"), F.col("season")))
                                    .alias("level")))
    return index, stats.join(deseason, PAIR)


def forecast_weeks(stg_sales: DataFrame, horizon: int = 4, level_weeks: int = 8,
                   origin: str | None = None) -> DataFrame:
    """Forecasts for the ``horizon`` Fridays after ``origin`` (default: the
    last week in the history) for every series observed at least once."""
    history = _history(stg_sales)
    if origin is not None:
        history = history.where(F.col("sales_date") <= F.lit(origin).cast("date"))
    index, levels = fit_seasonal_model(history, level_weeks)
    start = history.agg(F.max("sales_date").alias("_origin"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    future = (levels.join(F.broadcast(start.withColumn("_k", F.lit(1))),
                          F.lit(1) == F.col("_k")).drop("_k")
              .select(*PAIR, "level", "_origin", steps)
              .withColumn("sales_date", F.date_add("_origin", F.col("horizon") * 7))
              .withColumn("woy", F.weekofyear("sales_date")))
    out = future.join(index, PAIR + ["woy"], "left").select(
        *PAIR, "sales_date", F.col("horizon").cast("int"),
        (F.col("level") * F.coalesce(F.col("season"), F.lit(1.0))).alias("forecast"))
    return out


def backtest(stg_sales: DataFrame, holdout_weeks: int = 8, level_weeks: int = 8) -> DataFrame:
    """Weighted absolute percentage error of the model and of seasonal naive
    over the last ``holdout_weeks`` weeks, forecast from the weeks before."""
    history = _history(stg_sales)
    last = history.agg(F.max("sales_date").alias("_last"))
    cut = last.select(F.date_sub("_last", 7 * holdout_weeks).alias("_cut"))
    tagged = history.join(F.broadcast(cut), F.lit(True))
    train = tagged.where(F.col("sales_date") <= F.col("_cut")).drop("_cut")
    test = tagged.where(F.col("sales_date") > F.col("_cut")).drop("_cut")
    index, levels = fit_seasonal_model(train, level_weeks)
    model = (test.join(levels.select(*PAIR, "level"), PAIR)
             .join(index, PAIR + ["woy"], "left")
             .select(*PAIR, "sales_date", "y",
                     (F.col("level") * F.coalesce(F.col("season"), F.lit(1.0))).alias("f")))
    naive = history.select(*PAIR, F.date_add("sales_date", 364).alias("sales_date"),
                           F.col("y").alias("n"))
    scored = model.join(naive, PAIR + ["sales_date"], "inner")
    return scored.agg(
        F.count("*").alias("points"),
        (F.sum(F.abs(F.col("y") - F.col("f"))) / F.sum(F.abs("y"))).alias("model_wape"),
        (F.sum(F.abs(F.col("y") - F.col("n"))) / F.sum(F.abs("y"))).alias("naive_wape"))
