"""Forecasts of what users will do next, learned from what all users did before."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import ACTION_ORDER, ACTION_PAY, action_type
from shoptrail.functions.time import wall_clock
from shoptrail.operators.cohort import join_users, user_key
from shoptrail.session import run_dir

HORIZON = 7             # days that a forecast covers
HISTORY = 28            # days of behaviour that it looks at
_COUNTS = ("actions", "orders", "payments")


def user_days(actions: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, day, actions, orders, payments`` of known users, by time of action."""
    kind = action_type()
    return (join_users(actions, users)
            .select(user_key().alias("user_id"), kind.alias("kind"),
                    wall_clock("action_time").cast("date").alias("day"))
            .where(F.col("day").isNotNull())
            .groupBy("user_id", "day")
            .agg(F.count("*").alias("actions"),
                 F.count_if(F.col("kind") == ACTION_ORDER).alias("orders"),
                 F.count_if(F.col("kind") == ACTION_PAY).alias("payments")))


def _behaviour(days: DataFrame, until: date, first_day: date) -> DataFrame:
    """Daily rates and habits of every user active before ``until``.

    Rates make a short history comparable with a long one.
    """
    start = max(first_day, until - timedelta(days=HISTORY))
    features = []
    for since in (start, max(start, until - timedelta(days=HORIZON))):
        span = (until - since).days
        recent = F.col("day") >= F.lit(since)
        features += [F.log1p(F.coalesce(F.sum(F.when(recent, F.col(c))), F.lit(0)) / span)
                     for c in _COUNTS]
        features.append(F.count_if(recent) / span)
    idle = F.least(F.date_diff(F.lit(until), F.max("day")), F.lit(HISTORY))
    features.append(F.log1p(idle.cast("double")))
    return (days.where(F.col("day") < F.lit(until)).groupBy("user_id")
            .agg(*(f.alias(f"f{i}") for i, f in enumerate(features))))


def _with_outcome(behaviour: DataFrame, days: DataFrame, start: date) -> DataFrame:
    """Adds ``paid``: whether the user pays within the days from ``start`` on."""
    payers = (days.where((F.col("day") >= F.lit(start)) & (F.col("payments") > 0)
                         & (F.col("day") < F.lit(start + timedelta(days=HORIZON))))
              .select("user_id").distinct().withColumn("paid", F.lit(True)))
    return (behaviour.join(payers, "user_id", "left")
            .withColumn("paid", F.coalesce("paid", F.lit(False))))


def purchase_forecast(actions: DataFrame, users: DataFrame, cutoff: date,
                      training_weeks: int = 2) -> DataFrame:
    """``user_id, score, paid`` of every known user active before ``cutoff``.

    ``score`` is the forecast chance that the user pays for something in the
    week from ``cutoff`` on, ``paid`` whether that came true. A logistic
    regression learns the chance from the weeks just before the cutoff, each
    forecast from what came before it, so nothing later enters a score. If
    nobody or everybody paid in those weeks, all users share one score.
    """
    spark = actions.sparkSession
    folder = run_dir(spark, "purchase-forecast")
    user_days(actions, users).write.parquet(f"{folder}/days")
    days = spark.read.parquet(f"{folder}/days")
    past = days.where(F.col("day") < F.lit(cutoff))
    first_day = past.agg(F.min("day")).first()[0] or cutoff - timedelta(days=1)

    starts = [cutoff - timedelta(days=HORIZON * week) for week in range(1, training_weeks + 1)]
    now = _behaviour(past, cutoff, first_day)
    assembler = VectorAssembler(inputCols=now.columns[1:], outputCol="features")
    known = [_with_outcome(_behaviour(past, start, first_day), past, start)
             for start in starts if start > first_day]
    none = now.withColumn("paid", F.lit(False)).where(F.lit(False))
    reduce(DataFrame.union, known, none).write.parquet(f"{folder}/examples")
    examples = spark.read.parquet(f"{folder}/examples")
    examples = assembler.transform(examples).select("features", F.col("paid").cast("double"))
    payers, total = examples.agg(F.coalesce(F.sum("paid"), F.lit(0.0)), F.count("*")).first()

    result = _with_outcome(now, days, cutoff)
    if payers in (0, total):
        return result.select("user_id", F.lit((payers + 1) / (total + 2)).alias("score"), "paid")
    model = LogisticRegression(labelCol="paid", regParam=0.001, maxIter=30).fit(examples)
    # Sums over partitions differ in their last digits from run to run.
    chance = F.round(vector_to_array("probability")[1], 6)
    return (model.transform(assembler.transform(result))
            .select("user_id", chance.alias("score"), "paid"))
