"""What customers do over time: whether they return, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import ACTION_ORDER, action_type, split_id_list
from shoptrail.functions.time import wall_clock
from shoptrail.operators.cohort import join_users, user_key


def user_retention(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Of the known users first seen on a day, how many are active each later day.

    A user is active on the calendar day of ``action_time``, whenever the row
    landed. Actions are reduced to one row per user and day before anything
    else, so a busy user has at most as many rows as there are days.
    """
    active = (actions.select(user_key().alias("user_id"),
                             wall_clock("action_time").cast("date").alias("day"))
              .where("user_id IS NOT NULL AND day IS NOT NULL").distinct())
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = (join_users(active, users).select("day", first.alias("first_day"))
              .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
              .agg(F.count("*").alias("users")))
    # On day 0 the whole cohort is active; later days are never more.
    cohort = F.max("users").over(Window.partitionBy("first_day"))
    return (counts.withColumn("cohort_users", cohort)
            .withColumn("share", F.col("users") / F.col("cohort_users")))


def bought_together(actions: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` others most often in one order with it.

    An order holds each product once; orders of the same products are counted
    before their pairs are formed. Ties are in text order of the other product.
    """
    baskets = (actions.where(action_type() == ACTION_ORDER)
               .select(F.array_sort(F.array_distinct(split_id_list("order_product_ids")))
                       .alias("products"))
               .where(F.size("products") > 0)
               .groupBy("products").agg(F.count("*").alias("n")))
    held = baskets.select(F.explode("products").alias("product_id"), "products", "n")
    orders = held.groupBy("product_id").agg(F.sum("n").alias("orders"))
    pairs = (held.select("product_id", F.explode("products").alias("other_product_id"), "n")
             .where("product_id <> other_product_id")
             .groupBy("product_id", "other_product_id").agg(F.sum("n").alias("orders_together")))
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    return (pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
            .join(orders, "product_id")
            .select("product_id", "place", "other_product_id", "orders_together", "orders",
                    (F.col("orders_together") / F.col("orders")).alias("share")))
