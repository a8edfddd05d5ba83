"""The nightly run: load each landed day, report the past week, then all reports.

Every step replaces what an earlier run of it wrote, so a day can be loaded
again at any time. A day's clicks, orders and payments per category are stored
with it, and weekly reports add up seven of these small summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.operators import categories as cat
from shoptrail.operators.ingest import DATE_FORMAT, type_actions
from shoptrail.operators.ranking import top_k_global
from shoptrail.plans.actions import _ACTION_TYPE_SQL, _CATS_SQL
from shoptrail.plans.params import MARCH_2026, ReportParams
from shoptrail.plans.reports import report_run, table_overwrite
from shoptrail.schema import RAW_ACTION_SCHEMA, TYPED_ACTION_SCHEMA, conform_actions
from shoptrail.session import run_dir
from shoptrail.sources import catalog
from shoptrail.sources.tables import Tables

NIGHTLY_DATABASE = "shop_nightly"
ACTIONS, QUARANTINE = "user_visit_action", "user_visit_action_quarantine"
DAY_TOTALS, WEEKLY = "daily_category_counts", "weekly_top_categories"
NO_DAY = "none"  # stands for the rows whose date is none
DAYS = 7
MAX_SHARES = 64  # of a landing day, as files that tasks load side by side
COUNTS = ["click_count", "order_count", "pay_count"]
_COUNT_FIELDS = ", ".join(f"{name} long" for name in COUNTS)
TOTALS_SCHEMA = f"category_id string, {_COUNT_FIELDS}, date date"
WEEKLY_SCHEMA = f"place int, category_id string, {_COUNT_FIELDS}, report_date date"
QUARANTINE_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                              for f in RAW_ACTION_SCHEMA.fields) + ", landed string"


def create_tables(spark: SparkSession, database: str) -> None:
    """Empty action, quarantine, day total and weekly report tables, stored by day."""
    for table, schema, day in ((ACTIONS, TYPED_ACTION_SCHEMA, "date"),
                               (QUARANTINE, QUARANTINE_SCHEMA, "landed"),
                               (DAY_TOTALS, TOTALS_SCHEMA, "date"),
                               (WEEKLY, WEEKLY_SCHEMA, "report_date")):
        catalog.overwrite_table(spark.createDataFrame([], schema), database, table, [day])


def landing_day() -> Column:
    """The day a raw action landed, or :data:`NO_DAY` if its ``date`` is no day."""
    is_day = F.try_to_date("date", DATE_FORMAT).isNotNull()
    return F.when(is_day, F.col("date")).otherwise(NO_DAY)


def deal_out(actions: DataFrame, folder: str) -> DataFrame:
    """Write raw ``actions`` to ``folder`` by landing day (``landed``) and read them back.

    The rows of a day are spread over up to :data:`MAX_SHARES` files, fewer in a small
    log, so that many tasks can load one day.
    """
    share = F.pmod(F.xxhash64("session_id", "action_time"), F.lit(MAX_SHARES))
    (actions.withColumns({"landed": landing_day(), "share": share})
     .hint("rebalance", "landed", "share").drop("share")
     .write.partitionBy("landed").parquet(folder))
    schema = RAW_ACTION_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")
    return actions.sparkSession.read.schema(f"{schema}, landed string").parquet(folder)


def load_day(landed: DataFrame, day: str, database: str) -> None:
    """Store the raw actions that landed on ``day``, replacing an earlier load.

    Rows whose ``date`` or ``action_time`` does not parse go to the quarantine
    table; those without a day are all loaded as :data:`NO_DAY`. The day's counts
    per category are stored as well.
    """
    typed, rejected = type_actions(landed.where(landing_day() == day))
    catalog.replace_partition(rejected, database, QUARANTINE, "landed", day)
    if day != NO_DAY:
        catalog.replace_partition(typed.drop("date"), database, ACTIONS, "date", day)
        stored = _of_day(landed.sparkSession.table(f"{database}.{ACTIONS}"), day)
        counts = cat.category_counts(conform_actions(stored))
        catalog.replace_partition(counts.select("category_id", *COUNTS), database, DAY_TOTALS,
                                  "date", day)


def _of_day(rows: DataFrame, day: str) -> DataFrame:
    return rows.where(F.col("date") == F.lit(day).cast("date"))


def report_week(spark: SparkSession, day: str, database: str, k: int = cat.TOP_K) -> None:
    """Write the top categories of the stored ``day`` and the six days before it.

    A day without stored rows has an empty report.
    """
    last = F.lit(day).cast("date")
    totals = catalog.read_table(spark, database, DAY_TOTALS)
    week = (totals.where(F.col("date").between(F.date_sub(last, DAYS - 1), last))
            .groupBy("category_id").agg(*(F.sum(name).alias(name) for name in COUNTS)))
    if _of_day(catalog.read_table(spark, database, ACTIONS), day).isEmpty():
        week = week.limit(0)
    # At most k rows are left to number.
    place = F.row_number().over(Window.orderBy(*cat.category_order()))
    top = top_k_global(week, cat.category_order(), k)
    catalog.replace_partition(top.select(place.alias("place"), "category_id", *COUNTS),
                              database, WEEKLY, "report_date", day)


def reload_day(landed: DataFrame, day: str, database: str, k: int = cat.TOP_K) -> None:
    """Load ``day`` again and renew every report that it is part of: its own and
    those of the stored days up to six days later."""
    spark = landed.sparkSession
    load_day(landed, day, database)
    if day != NO_DAY:
        first = F.lit(day).cast("date")
        later = (catalog.read_table(spark, database, DAY_TOTALS).select("date").distinct()
                 .where((F.col("date") > first) & (F.col("date") < F.date_add(first, DAYS))))
        for date in [day, *(row["date"] for row in later.select(F.col("date").cast("string"))
                            .collect())]:
            report_week(spark, date, database, k)


def nightly_reports(spark: SparkSession, folder: str, params: ReportParams = MARCH_2026,
                    database: str = NIGHTLY_DATABASE) -> DataFrame:
    """Load the log by landing day, oldest first, with a weekly report after each.

    The log is first dealt out by landing day, so each load reads its own day only.
    The dimension tables are loaded into the same database first. After the last
    day the four reports are run on the stored tables and written to it as well.
    Returns the weekly reports.
    """
    table_overwrite(spark, folder, database)
    create_tables(spark, database)
    actions = deal_out(Tables.of(spark, folder).actions, run_dir(spark, "landed-actions"))
    days = [row["landed"] for row in actions.select("landed").distinct()
            .orderBy(F.try_to_date("landed", DATE_FORMAT)).collect()]
    for day in days:
        load_day(actions.where(F.col("landed") == day), day, database)
        if day != NO_DAY:
            report_week(spark, day, database, params.top_categories)
    report_run(spark, Tables(spark, database=database), params, database)
    return catalog.read_table(spark, database, WEEKLY, ["report_date", "place", "category_id",
                                                        *COUNTS])


NIGHTLY_REPORTS_SQL = f"""WITH stored AS (
  SELECT CAST(date AS DATE) AS d, {_ACTION_TYPE_SQL} AS t, {_CATS_SQL} AS cats
  FROM user_visit_action
  WHERE try_strptime(date, '%Y-%m-%d') IS NOT NULL
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
named AS (SELECT d, t, unnest(cats) AS category_id FROM stored),
counts AS (
  SELECT report_date, category_id, count(*) FILTER (WHERE t = 'click') AS click_count,
         count(*) FILTER (WHERE t = 'order') AS order_count,
         count(*) FILTER (WHERE t = 'pay') AS pay_count
  FROM (SELECT DISTINCT d AS report_date FROM stored)
  JOIN named ON d BETWEEN report_date - 6 AND report_date GROUP BY ALL)
SELECT report_date, row_number() OVER w AS place, category_id, click_count, order_count, pay_count
FROM counts
WINDOW w AS (PARTITION BY report_date
             ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id)
QUALIFY place <= 10"""
