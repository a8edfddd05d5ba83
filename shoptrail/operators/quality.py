"""Data checks of the action log, counted per landing day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.time import wall_clock
from shoptrail.operators.cohort import user_key
from shoptrail.operators.ingest import DATE_FORMAT
from shoptrail.schema import ACTION_COLUMNS, ID_LIST_COLUMNS


def _bad_list(column: str) -> Column:
    tokens = F.split(column, ",", -1)
    bad = ~F.col(column).rlike(r"\A[0-9]++(,[0-9]++)*+\z") | (
        F.size(F.array_distinct(tokens)) < F.size(tokens))
    return F.coalesce(bad, F.lit(False))


def _known(rows: DataFrame, table: DataFrame, key: str, value: Column, flag: str) -> DataFrame:
    keys = table.select(F.col(key).alias("key")).where("key IS NOT NULL").distinct()
    return (rows.join(keys, value == F.col("key"), "left")
            .withColumn(flag, F.col("key").isNotNull()).drop("key"))


def log_quality_report(actions: DataFrame, users: DataFrame, cities: DataFrame,
                       products: DataFrame) -> DataFrame:
    """``date, check_name, row_count, failed`` for every landing day and check.

    Equal rows are counted first, which also finds the repeated ones; all checks
    then run over the different rows in one pass. Few rows repeat, so they are dealt
    out before they are counted: the tasks that read the log hold none of it.
    """
    rows = (actions.repartition(*ACTION_COLUMNS).groupBy(*ACTION_COLUMNS)
            .agg(F.count("*").alias("n")))
    rows = _known(rows, users, "user_id", user_key(), "known_user")
    rows = _known(rows, cities, "city_id", F.col("city_id"), "known_city")
    rows = _known(rows, products, "product_id", F.col("click_product_id"), "known_product")
    landed = F.try_to_date("date", DATE_FORMAT)
    acted = wall_clock("action_time")
    bad_lists = F.lit(False)
    for column in ID_LIST_COLUMNS:
        bad_lists = bad_lists | _bad_list(column)
    checks = {
        "bad_time": landed.isNull() | acted.isNull(),
        "late": F.coalesce(landed > acted.cast("date"), F.lit(False)),
        "unknown_user": ~F.col("known_user"),
        "unknown_city": ~F.col("known_city"),
        "unknown_product": F.coalesce(F.col("click_product_id") > -1, F.lit(False))
                           & ~F.col("known_product"),
        "bad_list": bad_lists,
    }
    failed = {name: F.sum(F.when(fails, F.col("n")).otherwise(0)) for name, fails in checks.items()}
    failed["repeated"] = F.sum(F.col("n") - 1)
    return (rows.groupBy("date")
            .agg(F.sum("n").alias("row_count"), F.array(*(
                F.struct(F.lit(name).alias("check_name"), count.alias("failed"))
                for name, count in failed.items())).alias("checks"))
            .select("date", "row_count", F.inline("checks"))
            .select("date", "check_name", "row_count", "failed"))
