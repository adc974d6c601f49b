"""Forecast accuracy on held-out weeks, clustering of made-up profiles, and
the dashboard refresh."""

from collections import Counter

import datetime as dt
import decimal

from tillroll import schemas
from tillroll.operators import forecast
from tillroll.plans import jobs


def test_forecast_beats_seasonal_naive_on_held_out_weeks(spark, feed_dir):
    import os
    staged = jobs.stage_sales(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    r = forecast.backtest(staged, holdout_weeks=8).first()
    assert r.points > 1000
    assert r.model_wape < r.naive_wape


def test_forecast_covers_every_series_and_horizon(spark, feed_dir):
    staged = jobs.stage_sales(spark, feed_dir)
    out = forecast.forecast_weeks(staged, horizon=3)
    series = staged.dropna(subset=schemas.SALES_KEY + ["weekly_sales"]).select(
        "store_id", "dept_id").distinct().count()
    assert out.count() == 3 * series
    assert out.where("forecast IS NULL").count() == 0


def test_dashboard_refresh_has_every_panel(spark, feed_dir):
    panels = Counter(r.panel for r in jobs.dashboard_render(spark, feed_dir).collect())
    assert len(panels) == 17 and panels["kpis"] == 4 and panels["sales_by_store"] == 1
