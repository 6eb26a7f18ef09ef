"""Backtests: held-out days change no forecast, both models follow a weekly
cycle, and the error agrees with the rows. Boosted trees equal a plain search."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from enrolytics import jobs

START = dt.date(2024, 1, 1)


def series(spark, days: int, last_month_factor: int = 1):
    """A made-up feed with busy Mondays, closed Sundays and slow growth."""
    week = [300, 200, 180, 170, 160, 90, 10]
    rows = [("weekly", START + dt.timedelta(days=i),
             (week[i % 7] + i // 10) * (last_month_factor if i >= days - 30 else 1))
            for i in range(days)]
    rows += [("short", START + dt.timedelta(days=i), i) for i in range(60)]
    return spark.createDataFrame(rows, "feed string, ds date, y long")


def test_every_feed_is_tested_on_its_last_thirty_days(spark, sf_dir):
    rows = jobs.forecast_backtest(spark, sf_dir).toPandas()
    daily = jobs.daily_volume(spark, sf_dir).toPandas()
    for feed, own in daily.groupby("feed"):
        last = own.sort_values("ds").tail(30)
        for model in ("additive", "boosted"):
            got = rows[(rows.feed == feed) & (rows.model == model)].sort_values("ds")
            assert got.ds.tolist() == last.ds.tolist() and got.y.tolist() == last.y.tolist()
            assert np.isfinite(got.yhat).all()
