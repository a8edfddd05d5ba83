"""Which payments follow a click on an ad, and which ad was clicked last before them.

Users are worked through in slices as long as the time in which a payment may follow
a click, so that a busy one is spread over tasks. A click then covers all that follows
in its own slice, and a first part of the next one, where it leaves an event at the last
ms that it covers. So one pass over the events of a slice, in order of time, finds its
payments for every ad: clicks and payments are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import ACTION_PAY, action_type
from shoptrail.functions.time import wall_clock

CONVERSION_MS = 72 * 3_600_000
# Kinds of events, in their order within one ms.
CLICK, PAYMENT, LAST_COVERED = 0, 1, 2
COUNTS = ["clicks", "payments", "last_click_payments"]


def _click_events(clicks: DataFrame, allowed_ms: int, length: int) -> DataFrame:
    """Each click, and in the next slice the last ms that it covers."""
    start = F.col("at") - F.pmod("at", F.lit(length))
    events = F.inline(F.array(
        F.struct(start.alias("slice"), F.col("at"), F.lit(CLICK).alias("kind")),
        F.struct((start + length).alias("slice"), (F.col("at") + allowed_ms).alias("at"),
                 F.lit(LAST_COVERED).alias("kind"))))
    return (clicks.where("click_time IS NOT NULL")
            .select("user_id", "ad_id", F.unix_millis("click_time").alias("at"))
            .select("user_id", "ad_id", events))


def _payment_events(actions: DataFrame, length: int) -> DataFrame:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    paid_at = F.timestamp_diff("MILLISECOND", epoch, wall_clock("action_time"))
    return (actions.where(action_type() == ACTION_PAY).select("user_id", paid_at.alias("at"))
            .where("user_id IS NOT NULL AND at IS NOT NULL")
            .select("user_id", F.lit(None).cast("string").alias("ad_id"),
                    (F.col("at") - F.pmod("at", F.lit(length))).alias("slice"), "at",
                    F.lit(PAYMENT).alias("kind")))


def ad_conversions(clicks: DataFrame, actions: DataFrame,
                   allowed_ms: int = CONVERSION_MS) -> DataFrame:
    """Per ad its clicks, the users who clicked it, and the payments that followed.

    ``payments`` counts each payment that has a click on the ad by the same user
    at most ``allowed_ms`` before it; ``last_click_payments`` those whose latest
    click on any ad is on this one (of several at that time, the first in text
    order). Clicks without a time count nowhere; repeated rows count each time.
    """
    length = max(allowed_ms, 1)
    events = _click_events(clicks, allowed_ms, length).unionByName(_payment_events(actions, length))
    # Given a number, Spark does not merge shares by their size in the shuffle, where events
    # take far less room than in the memory of the task that sorts them.
    shares = int(clicks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = events.repartition(shares, "user_id", "slice")
    is_click, is_payment, is_last = (F.col("kind") == k for k in (CLICK, PAYMENT, LAST_COVERED))
    in_order = Window.partitionBy("user_id", "slice").orderBy("at", "kind", F.desc("ad_id"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    events = events.select(
        "user_id", "slice", "ad_id", "at", "kind",
        F.count(F.when(is_payment, 1)).over(so_far).alias("paid"),
        F.count(F.when(is_payment, 1)).over(whole).alias("paid_in_all"),
        F.last(F.when(is_click, F.col("ad_id")), ignorenulls=True).over(so_far).alias("latest"),
        F.last(F.when(is_last, F.struct("at", "ad_id")), ignorenulls=True).over(whole)
        .alias("earlier"))
    # A payment goes to the latest click of its slice, else to that of the slice before.
    still_covers = F.col("earlier.at") >= F.col("at")
    credited = F.coalesce("latest", F.when(still_covers, F.col("earlier.ad_id")))
    events = (events.where(is_click | (F.col("paid_in_all") > 0))
              .withColumn("ad_id", F.when(is_payment, credited).otherwise(F.col("ad_id")))
              .where(~is_payment | F.col("ad_id").isNotNull()))

    before_first = F.coalesce(F.min(F.when(is_click, F.col("paid"))), F.max("paid_in_all"))
    covered_before = F.coalesce(F.max(F.when(is_last, F.col("paid"))), F.lit(0))
    return (events.groupBy("user_id", "slice", "ad_id")
            .agg(F.count(F.when(is_click, 1)).alias("clicks"),
                 (F.max("paid_in_all") - before_first + F.least(covered_before, before_first))
                 .alias("payments"),
                 F.count(F.when(is_payment, 1)).alias("last_click_payments"))
            .groupBy("user_id", "ad_id").agg(*(F.sum(c).alias(c) for c in COUNTS))
            .groupBy("ad_id").agg(F.sum("clicks").alias("clicks"), F.count("*").alias("users"),
                                  *(F.sum(c).alias(c) for c in COUNTS[1:])))
