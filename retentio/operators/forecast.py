"""Who will order again: a logistic model of a person's past rhythm.

A person is described by the orders before a date, and the outcome is an order
in the months after it.  The model learns at dates whose whole outcome lies before
the forecast date, so nothing later can leak into a forecast.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators.shop import account_orders
from retentio.session import materialize

SIGNALS = ("orders", "recent", "idle", "known", "rhythm")


def _people_at(orders: DataFrame, moment: dt.datetime, end: dt.datetime) -> DataFrame:
    """People with an order before ``moment``: their signals then, and whether they order before ``end``."""
    when, at = F.col("purchase_date"), F.lit(moment)
    past = when < at
    found = orders.where(when < F.lit(end)).groupBy("unique_id").agg(
        F.count(F.when(past, 1)).alias("n"), F.count(F.when(past & (when >= F.lit(moment - dt.timedelta(days=180))), 1)).alias("late"),
        F.min(F.when(past, when)).alias("first"), F.max(F.when(past, when)).alias("last"), (F.count(F.when(~past, 1)) > 0).alias("bought_again"),
    ).where("n > 0")
    idle, known = F.datediff(at, F.col("last")), F.datediff(at, F.col("first"))
    return found.select(
        "unique_id", "bought_again", F.log1p("n").alias("orders"), F.log1p("late").alias("recent"), F.log1p(idle).alias("idle"), F.log1p(known).alias("known"),
        # How long the person has been away, in their usual gaps between orders; people with one order have none.
        F.when(F.col("n") > 1, F.log1p(idle * (F.col("n") - 1) / F.greatest(known - idle, F.lit(1)))).otherwise(0.0).alias("rhythm"))


def repeat_buyer_forecast(accounts: DataFrame, purchases: DataFrame, moment: dt.datetime, end: dt.datetime, lessons: int = 2) -> DataFrame:
    """Per person with an order before ``moment``: the ``probability`` of another one before ``end``, and whether it came (``bought_again``).

    The model learns from ``lessons`` earlier dates, each as far before the next
    as ``end`` is after ``moment``.  Without anyone to learn from, every probability is 0.5.
    """
    orders = materialize(account_orders(accounts, purchases).select("unique_id", "purchase_date"))
    span = end - moment
    past = reduce(DataFrame.unionByName, [_people_at(orders, moment - span * i, moment - span * (i - 1)) for i in range(1, lessons + 1)])
    people = _people_at(orders, moment, end)
    if past.isEmpty():
        return people.select("unique_id", "bought_again", F.lit(0.5).alias("probability"))
    vectors = VectorAssembler(inputCols=list(SIGNALS), outputCol="signals")
    learner = LogisticRegression(featuresCol="signals", labelCol="label", probabilityCol="chances", regParam=1e-4)
    model = learner.fit(vectors.transform(past.withColumn("label", F.col("bought_again").cast("double"))))
    chances = vector_to_array("chances")
    # A model that has seen one outcome only knows one chance.
    return model.transform(vectors.transform(people)).select(
        "unique_id", "bought_again", F.coalesce(F.get(chances, F.lit(1)), F.lit(0.0)).alias("probability"))
