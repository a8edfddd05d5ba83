"""How many different users something reached: categories over any days, ads by place.

Different users do not add up over days or places. Category reach keeps a sketch
per day and category instead, and sketches merge: any span of days is answered
from them, without the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import touched_categories
from shoptrail.functions.time import wall_clock
from shoptrail.operators.cohort import join_users, user_key

SKETCH_BITS = 14  # a standard error of 0.8 percent in at most 16 KB
SPANS = (1, 7, 30)

PLACES = (("area", "city_name"), ("area",), ())


def daily_category_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """``day, category_id, users``: a sketch of the known users who touched the
    category on that day of ``action_time``."""
    named = join_users(actions, users).select(
        user_key().alias("user"), wall_clock("action_time").cast("date").alias("day"),
        F.explode(touched_categories()).alias("category_id"))
    return (named.where("day IS NOT NULL").groupBy("day", "category_id")
            .agg(F.hll_sketch_agg("user", SKETCH_BITS).alias("users")))


def category_reach(sketches: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Users per category in the last days up to each day with a sketch.

    ``sketches`` are :func:`daily_category_users`; each of ``spans`` is a number
    of calendar days, the last day included. Numbers are estimates, a few percent
    off at most.
    """
    last_days = sketches.select(F.col("day").alias("last_day")).distinct()
    length = F.explode(F.array(*map(F.lit, spans))).alias("days")
    reached = (sketches.select("day", "category_id", "users", length)
               .withColumn("last_day", F.explode(F.expr("sequence(day, date_add(day, days - 1))"))))
    return (reached.join(last_days, "last_day", "left_semi")
            .groupBy("last_day", "days", "category_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users")))


def ad_reach_totals(clicks: DataFrame) -> DataFrame:
    """Clicks and different users by day, place and ad, with all subtotals.

    ``grouped_by`` names the columns of a row's grouping; the others are null.
    Places are cities within areas, areas, or all. Clicks are counted per user
    before the groupings multiply them, first by day and ad, then by place: a task
    then holds a few copies of its rows at a time, not one for each grouping.
    """
    dims = ["day", "area", "city_name", "ad_id"]
    counted = clicks.groupBy(*dims, "user_id").agg(F.count("*").alias("n"))
    in_cities = [[*day, "area", "city_name", *ad, "user_id"] for day in (["day"], [])
                 for ad in (["ad_id"], [])]
    counted = (counted.groupingSets([[F.col(c) for c in columns] for columns in in_cities],
                                    *map(F.col, [*dims, "user_id"]))
               .agg(F.grouping("day").alias("all_days"), F.grouping("ad_id").alias("all_ads"),
                    F.sum("n").alias("n")))
    kept = ["all_days", "all_ads", "day", "ad_id"]
    named = F.concat_ws(",", F.when(F.col("all_days") == 0, F.lit("day")),
                        *(F.when(F.grouping(c) == 0, F.lit(c)) for c in PLACES[0]),
                        F.when(F.col("all_ads") == 0, F.lit("ad_id")))
    return (counted.groupingSets([[F.col(c) for c in [*kept, *place]] for place in PLACES],
                                 *map(F.col, [*kept, *PLACES[0]]))
            .agg(named.alias("grouped_by"), F.sum("n").alias("clicks"),
                 F.count_distinct("user_id").alias("users"))
            .select("grouped_by", *dims, "clicks", "users"))
