"""Product recommendations, learned from what all users click, order and pay for."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import split_id_list
from shoptrail.functions.time import wall_clock
from shoptrail.operators.cohort import join_users, user_key
from shoptrail.operators.regions import filter_product_clicks
from shoptrail.session import run_dir

CLICK_WEIGHT, ORDER_WEIGHT, PAY_WEIGHT = 1.0, 3.0, 5.0
NUMBER_GROUPS = 4096
TASTES = 64              # groups of users who like the same products

_log = logging.getLogger(__name__)


def product_interest(actions: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """``user_id, product_id, weight, clicks`` of known users and products."""
    def ids(column: str) -> Column:
        return F.transform(split_id_list(column), lambda x: x.try_cast("long"))

    def parts(products: Column, weight: float, click: int) -> Column:
        return F.transform(F.coalesce(products, F.array().cast("array<long>")), lambda p: F.struct(
            p.alias("product_id"), F.lit(weight).alias("weight"), F.lit(click).alias("clicks")))

    # A click may name a product but no category.
    clicked = F.when(F.col("click_product_id") > -1, F.array("click_product_id"))
    return (actions.select(user_key().alias("user_id"), F.inline(F.concat(
                parts(clicked, CLICK_WEIGHT, 1), parts(ids("order_product_ids"), ORDER_WEIGHT, 0),
                parts(ids("pay_product_ids"), PAY_WEIGHT, 0))))
            .groupBy("user_id", "product_id")
            .agg(F.sum("weight").alias("weight"), F.sum("clicks").alias("clicks"))
            .join(users.select("user_id").distinct(), "user_id", "left_semi")
            .join(products.select("product_id"), "product_id", "left_semi"))


def _numbered(ids: DataFrame, key: str, number: str) -> DataFrame:
    """Distinct ids with a 32-bit number each, as the model needs."""
    group = F.pmod(F.xxhash64(key), F.lit(NUMBER_GROUPS))
    nth = F.row_number().over(Window.partitionBy("group").orderBy(key)) - 1
    return (ids.select(key).distinct().withColumn("group", group)
            .select(key, (nth * NUMBER_GROUPS + F.col("group")).cast("int").alias(number)))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _best_unclicked(ratings: DataFrame, folder: str, k: int, rank: int) -> DataFrame:
    """``user, item, place`` of the ``k`` best items that each user has not clicked.

    An item's score is the share of all users who took an interest in it, plus
    the user's own interest as a matrix factorisation (implicit ALS) sees it.
    Users are grouped by taste, and each is scored against the best items of
    their taste only: ten times ``k`` of them, and two more for each item that
    the user clicked. So the work grows with users and clicks, not with users
    times items.
    """
    spark = ratings.sparkSession
    model = ALS(rank=rank, maxIter=8, regParam=0.5, alpha=1.0, implicitPrefs=True, seed=7,
                userCol="user", itemCol="item", ratingCol="weight").fit(ratings)
    # A score is the product of two profiles, as the share stands beside a 1.
    total = ratings.agg(F.count_distinct("user")).first()[0]
    shares = ratings.groupBy(F.col("item").alias("id")).agg((F.count("*") / total).alias("share"))
    (model.itemFactors.join(shares, "id")
     .select(F.col("id").alias("item"), F.concat(F.array("share"), "features").alias("profile"))
     .write.parquet(f"{folder}/item-profiles"))
    lengths = ratings.groupBy(F.col("user").alias("id")).agg(
        (2 * F.count_if(F.col("clicks") > 0) + 10 * k).alias("length"))
    profile = F.concat(F.array(F.lit(1.0)), "features")
    people = (model.userFactors.join(lengths, "id")
              .select(F.col("id").alias("user"), "length", profile.alias("profile"),
                      array_to_vector(profile).alias("features")))
    tastes = KMeans(k=TASTES, maxIter=5, seed=7, predictionCol="taste").fit(people)
    tastes.transform(people).drop("features").write.parquet(f"{folder}/user-profiles")
    items, people = (spark.read.parquet(f"{folder}/{name}-profiles") for name in ("item", "user"))

    centres = F.array(*(F.array(*map(F.lit, map(float, c))) for c in tastes.clusterCenters()))
    liked = F.transform(centres, lambda centre: _dot(centre, F.col("profile")))
    nth = F.row_number().over(Window.partitionBy("taste").orderBy(F.desc("liking"), "item"))
    candidates = (items.select("item", F.col("profile").alias("item_profile"),
                               F.posexplode(liked).alias("taste", "liking"))
                  .withColumn("nth", nth)
                  .join(people.groupBy("taste").agg(F.max("length").alias("longest")), "taste")
                  .where("nth <= longest").drop("liking", "longest"))
    best = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    return (people.join(candidates, "taste").where("nth <= length")
            .select("user", "item", _dot(F.col("profile"), F.col("item_profile")).alias("score"))
            .join(ratings.where("clicks > 0").select("user", "item"), ["user", "item"], "left_anti")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
            .drop("score"))


def product_recommendations(actions: DataFrame, users: DataFrame, products: DataFrame,
                            k: int = 10, rank: int = 16) -> DataFrame:
    """``user_id, place, product_id``: up to ``k`` products for every user, best first.

    They are learned from the interest of all users and leave out what a user
    has clicked. Users who showed no interest in any product get the most
    popular ones. Fewer than ``k`` only if a user clicked nearly everything.
    """
    spark = actions.sparkSession
    folder = run_dir(spark, "product-interest")
    interest = product_interest(actions, users, products)
    interest.write.parquet(f"{folder}/interest")
    interest = spark.read.parquet(f"{folder}/interest")
    for key, number in (("user_id", "user"), ("product_id", "item")):
        _numbered(interest, key, number).write.parquet(f"{folder}/{number}")
    people, items = (spark.read.parquet(f"{folder}/{name}") for name in ("user", "item"))
    popular = [row["product_id"] for row in
               interest.groupBy("product_id").agg(F.sum("weight").alias("weight"))
               .orderBy(F.desc("weight"), "product_id").limit(k).collect()]
    best = F.array(*map(F.lit, popular)).cast("array<long>")
    idle = (users.select("user_id").distinct().join(people, "user_id", "left_anti")
            .select("user_id", F.posexplode(best).alias("place", "product_id"))
            .withColumn("place", F.col("place") + 1))
    if not popular:
        return idle

    (interest.join(people, "user_id").join(items, "product_id")
     .select("user", "item", "weight", "clicks").write.parquet(f"{folder}/ratings"))
    ranked = _best_unclicked(spark.read.parquet(f"{folder}/ratings"), folder, k, rank)
    return (ranked.join(people, "user").join(items, "item").select("user_id", "place", "product_id")
            .union(idle))


def _popularity(clicks: DataFrame) -> DataFrame:
    """``product_id, popularity``: 1 for the product clicked most ``earlier``, ties by lower id.

    Only the distinct click counts, few even in a long log, meet in one task.
    """
    counts = clicks.groupBy("product_id").agg(F.sum("earlier").alias("n")).where("n > 0")
    above = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = (counts.groupBy("n").agg(F.count("*").alias("products"))
             .select("n", F.coalesce(F.sum("products").over(above), F.lit(0)).alias("ahead")))
    place = F.row_number().over(Window.partitionBy("n").orderBy("product_id"))
    return (counts.withColumn("place", place).join(ahead, "n")
            .select("product_id", (F.col("ahead") + F.col("place")).alias("popularity")))


def recommendation_backtest(actions: DataFrame, users: DataFrame, products: DataFrame,
                            cutoff: datetime, k: int = 10) -> DataFrame:
    """``user_id, new_products, popular_hits, learned_hits``: what ``k`` tips would have hit.

    A user's new products are those clicked from ``cutoff`` on but not before.
    Hits are the new products among the ``k`` most popular ones that the user
    had not clicked, and among ``k`` products recommended from the actions
    before the cutoff. Users without an earlier click or a new product are left
    out. The mean hits of both methods are logged.
    """
    spark = actions.sparkSession
    folder = run_dir(spark, "recommendation-backtest")
    timed = actions.withColumn("at", wall_clock("action_time"))
    before = F.col("at") < F.lit(cutoff).cast("timestamp_ntz")
    (join_users(filter_product_clicks(timed), users).where("at IS NOT NULL")
     .groupBy(user_key().alias("user_id"), F.col("click_product_id").alias("product_id"))
     .agg(F.count_if(before).alias("earlier"))
     .join(products.select("product_id"), "product_id", "left_semi")
     .write.parquet(f"{folder}/clicks"))
    clicks = spark.read.parquet(f"{folder}/clicks")

    # A new product is a popular tip if fewer than k products are more popular,
    # not counting those the user had clicked; no list of tips is needed per user.
    passed = F.count_if(F.col("earlier") > 0).over(
        Window.partitionBy("user_id").orderBy(F.asc_nulls_last("popularity")))
    tips = product_recommendations(timed.where(before), users, products, k)
    new = F.col("earlier") == 0
    hits = (clicks.join(_popularity(clicks), "product_id", "left")
            .withColumn("popular", F.col("popularity") - passed <= k)
            .join(tips.withColumn("learned", F.lit(True)), ["user_id", "product_id"], "left")
            .groupBy("user_id")
            .agg(F.count_if(new).alias("new_products"),
                 F.count_if(new & F.col("popular")).alias("popular_hits"),
                 F.count_if(new & F.col("learned")).alias("learned_hits"),
                 F.count_if(~new).alias("known"))
            .where("new_products > 0 AND known > 0").drop("known"))
    hits.write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")
    tested, popular, learned = hits.agg(
        F.count("*"), F.avg("popular_hits"), F.avg("learned_hits")).first()
    _log.info("mean hits of %d tips over %d users: most popular %.3f, learned %.3f",
              k, tested, popular or 0, learned or 0)
    return hits
