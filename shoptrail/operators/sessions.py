"""What happens within sessions: summaries, the way to a purchase, search credit.

A session is every action sharing a ``session_id``; it is never cut by time
gaps. Hot sessions are counted down before any of their rows meet in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import (
    ACTION_CLICK, ACTION_ORDER, ACTION_PAY, ACTION_SEARCH, action_type, touched_categories)
from shoptrail.functions.time import wall_clock
from shoptrail.operators.funnel import SLICE_CHARS


def session_summaries(actions: DataFrame) -> DataFrame:
    """One row per session: its user, times, first and last page, and actions by type.

    Actions whose ``action_time`` does not parse are left out. Of several users
    the first in text order is named. Actions of the same second are in order
    of ``page_id``, null last.
    """
    timed = actions.select("session_id", "user_id", "page_id", action_type().alias("type"),
                           wall_clock("action_time").alias("time")).where("time IS NOT NULL")
    place = F.struct("time", F.isnull("page_id").alias("unknown"), "page_id")

    def count(kind: str) -> F.Column:
        return F.count_if(F.col("type") == kind)

    return (timed.groupBy("session_id")
            .agg(F.min("user_id").alias("user_id"),
                 F.min(place).alias("entry"), F.max(place).alias("exit"),
                 F.count_distinct("page_id").alias("pages"),
                 count(ACTION_SEARCH).alias("searches"), count(ACTION_CLICK).alias("clicks"),
                 count(ACTION_ORDER).alias("orders"), count(ACTION_PAY).alias("payments"))
            .select("session_id", "user_id", F.col("entry.time").alias("start_time"),
                    F.col("exit.time").alias("end_time"),
                    F.timestamp_diff("SECOND", F.col("entry.time"), F.col("exit.time"))
                    .alias("duration_s"),
                    F.col("entry.page_id").alias("entry_page"),
                    F.col("exit.page_id").alias("exit_page"),
                    "pages", "searches", "clicks", "orders", "payments"))


def category_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per category the sessions that click it, then order it, then pay for it.

    An order counts from the session's first click on the category on, a
    payment from the first such order on; the same second is in time. Sessions
    are matched by their first or last time of each step, not action by action.
    """
    key = ["category_id", "session_id"]
    touched = actions.select("session_id", "action_time", action_type().alias("type"),
                             F.explode(touched_categories()).alias("category_id"))

    def step(kind: str) -> DataFrame:
        return touched.where(F.col("type") == kind)

    clicked = step(ACTION_CLICK).groupBy(*key).agg(F.min("action_time").alias("clicked_at"))
    # At most one row per second of a session and category meets in a task.
    ordered = (step(ACTION_ORDER).distinct().join(clicked, key).where("action_time >= clicked_at")
               .groupBy(*key).agg(F.min("action_time").alias("ordered_at")))
    paid = step(ACTION_PAY).groupBy(*key).agg(F.max("action_time").alias("paid_at"))
    return (clicked.join(ordered, key, "left").join(paid, key, "left")
            .groupBy("category_id")
            .agg(F.count("clicked_at").alias("clicked"), F.count("ordered_at").alias("ordered"),
                 F.count_if(F.col("paid_at") >= F.col("ordered_at")).alias("paid"))
            .select("*", (F.col("ordered") / F.col("clicked")).alias("order_rate"),
                    F.try_divide("paid", "ordered").alias("pay_rate")))


def search_attribution(actions: DataFrame) -> DataFrame:
    """Per search keyword its searches, and the orders and payments credited to it.

    Keywords are lower-cased and lose the blanks at their ends. An order or
    payment is credited to the latest search of its session that is not after
    it; of several keywords in that second, to the first in text order.

    Sessions are worked through in slices of an hour. What comes before the
    first search of a slice goes to the last keyword of the earlier slices,
    found over one row per slice and keyword.
    """
    typed = actions.select(
        "session_id", "action_time", action_type().alias("type"),
        F.nullif(F.trim(F.lower("search_keyword")), F.lit("")).alias("keyword"))
    searches = typed.where((F.col("type") == ACTION_SEARCH) & F.col("keyword").isNotNull())
    bought = typed.where(F.col("type").isin(ACTION_ORDER, ACTION_PAY)).withColumn(
        "keyword", F.lit(None).cast("string"))
    seconds = (searches.union(bought).groupBy("session_id", "action_time")
               .agg(F.min("keyword").alias("keyword"),
                    F.count_if(F.col("type") == ACTION_ORDER).alias("orders"),
                    F.count_if(F.col("type") == ACTION_PAY).alias("payments"))
               .withColumn("slice", F.substring("action_time", 1, SLICE_CHARS)))
    in_slice = Window.partitionBy("session_id", "slice").orderBy("action_time")
    earlier = (Window.partitionBy("session_id").orderBy("until")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    credited = (seconds.withColumn("keyword", F.last("keyword", ignorenulls=True).over(in_slice))
                .groupBy("session_id", "slice", "keyword")
                .agg(F.max("action_time").alias("until"), F.sum("orders").alias("orders"),
                     F.sum("payments").alias("payments"))
                .select(F.last("keyword", ignorenulls=True).over(earlier).alias("keyword"),
                        F.lit(0).alias("searches"), "orders", "payments")
                .where("keyword IS NOT NULL"))
    searched = searches.groupBy("keyword").agg(F.count("*").alias("searches")).select(
        "keyword", "searches", F.lit(0).alias("orders"), F.lit(0).alias("payments"))
    return (searched.union(credited).groupBy("keyword")
            .agg(*(F.sum(name).alias(name) for name in ("searches", "orders", "payments"))))


def open_sessions(actions: DataFrame) -> DataFrame:
    """Sessions started, open, and open at once, for each minute with an action.

    A session is open from its first to its last second. Only starts and ends are
    counted, per second, and running totals of them give the sessions open: within
    a day over its seconds, and across days over one row a day.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    times = actions.select("session_id", F.timestamp_diff(
        "SECOND", epoch, wall_clock("action_time")).alias("at")).where("at IS NOT NULL")
    lasting = times.groupBy("session_id").agg(F.min("at").alias("start"), F.max("at").alias("end"))

    def change(at: str, started: int, ended: int, active: int) -> F.Column:
        return F.struct(F.expr(at).alias("at"), F.lit(started).alias("started"),
                        F.lit(ended).alias("ended"), F.lit(active).alias("active"))

    changes = lasting.select(F.inline(F.array(change("start", 1, 0, 0), change("end + 1", 0, 1, 0))))
    active = times.select((F.col("at") - F.pmod("at", F.lit(60))).alias("at")).distinct()
    seconds = (changes.union(active.select("at", F.lit(0), F.lit(0), F.lit(1))).groupBy("at")
               .agg(*(F.sum(c).alias(c) for c in ("started", "ended", "active")))
               .withColumn("day", F.col("at") - F.pmod("at", F.lit(86_400)))
               .withColumn("minute", F.col("at") - F.pmod("at", F.lit(60))))
    # One row per calendar day is left for this window.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (seconds.groupBy("day").agg(F.sum(F.col("started") - F.col("ended")).alias("kept"))
            .select("day", F.coalesce(F.sum("kept").over(earlier), F.lit(0)).alias("before")))
    in_day = (Window.partitionBy("day").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    now = F.sum(F.col("started") - F.col("ended")).over(in_day) + F.col("before")
    return (seconds.join(days, "day").withColumn("now", now).groupBy("minute")
            # Those open from before are what is left at the first second, without its starts.
            .agg(F.sum("active").alias("active"), F.sum("started").alias("started"),
                 F.min_by(F.col("now") - F.col("started"), "at").alias("kept"),
                 F.max("now").alias("peak_sessions"))
            .where("active > 0")
            .select(F.timestamp_seconds("minute").alias("minute"), "started",
                    (F.col("kept") + F.col("started")).alias("open_sessions"), "peak_sessions"))
