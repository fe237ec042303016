"""The forecast ranks people well, is calibrated, and knows nothing of later orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retentio.operators.forecast import repeat_buyer_forecast
from retentio.plans import shop_jobs
from retentio.sources.tables import Shop
from tests.conftest import data_dir


def test_forecast_is_better_than_the_average(spark):
    rows = shop_jobs.repeat_buyer_forecast(spark, data_dir("sf0.1")).toPandas()
    assert len(rows) >= 1000 and rows.unique_id.is_unique and rows.probability.between(0, 1).all()
    share, ranks = rows.bought_again.mean(), rows.probability.rank()
    again = rows.bought_again.sum()
    area = (ranks[rows.bought_again].sum() - again * (again + 1) / 2) / (again * (len(rows) - again))
    assert area >= 0.7
    assert ((rows.probability - rows.bought_again) ** 2).mean() < share * (1 - share)


def test_later_orders_change_no_probability(spark):
    s, day = Shop(spark, data_dir("sf0.001")), shop_jobs.FORECAST_FROM
    forecast = lambda orders: {r.unique_id: r.probability for r in repeat_buyer_forecast(s.accounts, orders, day, shop_jobs.FORECAST_TO).collect()}
    alone = forecast(s.purchases.where(F.col("purchase_date") < F.lit(day)))
    together = forecast(s.purchases)
    assert alone.keys() == together.keys() and all(together[k] == pytest.approx(p, abs=1e-9) for k, p in alone.items())
    first = s.purchases.agg(F.min("purchase_date")).first()[0]
    new = repeat_buyer_forecast(s.accounts, s.purchases, first + dt.timedelta(days=9), first + dt.timedelta(days=99))
    assert {r.probability for r in new.collect()} == {0.5}
