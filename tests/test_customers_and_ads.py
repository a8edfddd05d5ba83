"""Paths, reach and conversions against plain versions on small, invented rows."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import conversions
from shoptrail.schema import RAW_ACTION_SCHEMA


def _actions(spark, rows, columns):
    given = spark.createDataFrame(rows, columns)
    return given.select(*(F.col(f.name) if f.name in given.columns
                          else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_ACTION_SCHEMA))


def test_conversions_equal_every_pair_of_click_and_payment(spark):
    # One invented user makes half of all clicks and payments.
    rnd, allowed = random.Random(5), 3_600_000
    base = 1_772_323_200_000  # 2026-03-01 00:00:00 UTC
    users = ["busy", "busy", "a", "b"]
    clicks = [(rnd.choice(users), rnd.choice("123"), base + 1000 * rnd.randrange(200_000))
              for _ in range(300)]
    clicks += clicks[:20]
    paid = [(rnd.choice(users), 1000 * rnd.randrange(200_000)) for _ in range(150)]
    paid += [(user, at - base) for user, _, at in clicks[:10]]
    paid += [(user, at - base + allowed) for user, _, at in clicks[10:20]]
    payments, last = Counter(), Counter()
    for user, at in paid:
        before = [(c, ad) for u, ad, c in clicks if u == user and 0 <= base + at - c <= allowed]
        payments.update({ad for _, ad in before})
        if before:
            latest = max(c for c, _ in before)
            last[min(ad for c, ad in before if c == latest)] += 1
    want = {ad: (sum(a == ad for _, a, _ in clicks), len({u for u, a, _ in clicks if a == ad}),
                 payments[ad], last[ad]) for ad in "123"}
    made = spark.createDataFrame(clicks, "user_id string, ad_id string, ms long").select(
        "user_id", "ad_id", F.timestamp_millis("ms").alias("click_time"))
    log = spark.createDataFrame(paid, "user_id string, ms long").select(
        "user_id", F.date_format(F.timestamp_millis(F.col("ms") + base), "yyyy-MM-dd HH:mm:ss")
        .alias("action_time"), F.lit("1").alias("pay_category_ids"),
        *(F.lit(None).cast("string").alias(c) for c in ("click_category_id", "order_category_ids")))
    got = {r.ad_id: (r.clicks, r.users, r.payments, r.last_click_payments)
           for r in conversions.ad_conversions(made, log, allowed).collect()}
    assert got == want
