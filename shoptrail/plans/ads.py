"""Batch jobs over the ad-click topic: parsing, counters and the blacklist.

The ``*_SQL`` constants restate each result in plain SQL over tables named
like the inputs, as a second definition to test against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import ads, conversions, reach
from shoptrail.plans.params import MARCH_2026, ReportParams
from shoptrail.session import run_dir
from shoptrail.sources import state_tables as st
from shoptrail.sources.tables import Tables

REPLAY_HOURS = 15 * 24  # hourly batches that a replay works out at once

_PARSE_CTE = """r AS (
  SELECT "partition", "offset", "timestamp", value, string_split(value, ',') AS f FROM ads_log),
p AS (
  SELECT *, regexp_full_match(f[1], '[0-9]+') AS dated,
         CASE WHEN TRY_CAST(ltrim(f[1], '0') AS BIGINT) <= 9223372036854775
              THEN CAST(ltrim(f[1], '0') AS BIGINT)
              WHEN regexp_full_match(f[1], '0+') THEN 0 END AS ms
  FROM r),
clicks AS (
  SELECT "partition", "offset", "timestamp", epoch_ms(ms) AS click_time,
         CAST(epoch_ms(ms) AS DATE) AS day, f[2] AS area, f[3] AS city_name,
         f[4] AS user_id, f[5] AS ad_id,
         epoch_us("timestamp") // 3600000000 AS batch_id
  FROM p WHERE dated AND len(f) >= 5 AND f[5] <> '')"""
_CLICK_COLUMNS = '"partition", "offset", click_time, day, area, city_name, user_id, ad_id'
_REPLAY_CTE = _PARSE_CTE + """,
live AS (SELECT * FROM clicks WHERE user_id NOT IN (SELECT user_id FROM blocked_users)),
per_batch AS (SELECT user_id, day, ad_id, batch_id, count(*) AS n FROM live
              GROUP BY user_id, day, ad_id, batch_id),
running AS (SELECT *, sum(n) OVER (PARTITION BY user_id, day, ad_id ORDER BY batch_id) AS total
            FROM per_batch),
blocked_at AS (SELECT user_id, min(batch_id) AS b FROM running WHERE total >= 100
               GROUP BY user_id)"""


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return Tables.of(spark, folder).ad_records


def _clicks(spark: SparkSession, folder: str) -> DataFrame:
    return ads.parse_ad_clicks(_records(spark, folder))


def parse_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed topic records as typed clicks."""
    return _clicks(spark, folder)


PARSE_AD_CLICKS_SQL = f"WITH {_PARSE_CTE} SELECT {_CLICK_COLUMNS} FROM clicks"


def ad_click_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records that cannot be parsed, kept apart instead of failing the job."""
    return ads.ad_click_rejects(_records(spark, folder))


AD_CLICK_REJECTS_SQL = f"""WITH {_PARSE_CTE}
SELECT "partition", "offset", value FROM ads_log
WHERE ("partition", "offset") NOT IN (SELECT ("partition", "offset") FROM clicks)"""


def epoch_to_day(spark: SparkSession, folder: str) -> DataFrame:
    return ads.epoch_to_day(_records(spark, folder))


EPOCH_TO_DAY_SQL = f"""WITH {_PARSE_CTE}
SELECT "partition", "offset", epoch_ms(ms) AS click_time, CAST(epoch_ms(ms) AS DATE) AS day
FROM p WHERE dated"""


def daily_ad_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user, day and ad over the whole topic, no blacklist."""
    return ads.daily_ad_click_counts(_clicks(spark, folder))


DAILY_AD_CLICK_COUNTS_SQL = f"""WITH {_PARSE_CTE}
SELECT user_id, day, ad_id, count(*) AS click_count FROM clicks GROUP BY user_id, day, ad_id"""


def blacklist_promotion(spark: SparkSession, folder: str,
                        params: ReportParams = MARCH_2026) -> DataFrame:
    """Users with at least the threshold of clicks on one ad on one day."""
    return ads.blacklist_promotion(_clicks(spark, folder), params.block_threshold)


BLACKLIST_PROMOTION_SQL = f"""WITH {_PARSE_CTE}
SELECT DISTINCT user_id FROM clicks GROUP BY user_id, day, ad_id HAVING count(*) >= 100"""


def billable_ad_clicks(spark: SparkSession, folder: str,
                       params: ReportParams = MARCH_2026) -> DataFrame:
    """Clicks that an advertiser can be billed for, per day and ad."""
    t = Tables.of(spark, folder)
    return ads.billable_ad_clicks(t.ad_records, t.blocked_users, params.block_threshold)


BILLABLE_AD_CLICKS_SQL = f"""WITH {_PARSE_CTE},
barred AS (SELECT user_id FROM blocked_users UNION
           SELECT user_id FROM clicks GROUP BY user_id, day, ad_id HAVING count(*) >= 100),
valued AS (SELECT day, f[5] AS ad_id, f[4] AS user_id, value
           FROM (SELECT CAST(epoch_ms(ms) AS DATE) AS day, f, value FROM p
                 WHERE dated AND len(f) >= 5 AND f[5] <> ''))
SELECT day, ad_id, count(*) AS deliveries, count(DISTINCT value) AS clicks,
       count(DISTINCT value) FILTER (WHERE user_id NOT IN (SELECT user_id FROM barred))
         AS billable_clicks
FROM valued GROUP BY day, ad_id"""


def daily_area_city_ad_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ads.daily_area_city_ad_counts(_clicks(spark, folder))


DAILY_AREA_CITY_AD_COUNTS_SQL = f"""WITH {_PARSE_CTE}
SELECT day, area, city_name, ad_id, count(*) AS click_count FROM clicks
GROUP BY day, area, city_name, ad_id"""


def ad_reach_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and different users by day, place and ad, with all subtotals."""
    return reach.ad_reach_totals(_clicks(spark, folder))


AD_REACH_TOTALS_SQL = f"""WITH {_PARSE_CTE}
SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END,
                 CASE WHEN grouping(area) = 0 THEN 'area' END,
                 CASE WHEN grouping(city_name) = 0 THEN 'city_name' END,
                 CASE WHEN grouping(ad_id) = 0 THEN 'ad_id' END) AS grouped_by,
       day, area, city_name, ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM clicks
GROUP BY GROUPING SETS (
  (day, area, city_name, ad_id), (day, area, city_name), (day, area, ad_id), (day, area),
  (day, ad_id), (day), (area, city_name, ad_id), (area, city_name), (area, ad_id), (area),
  (ad_id), ())"""


def ad_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that follow a click on each ad within three days."""
    t = Tables.of(spark, folder)
    return conversions.ad_conversions(ads.parse_ad_clicks(t.ad_records), t.actions)


AD_CONVERSIONS_SQL = f"""WITH {_PARSE_CTE},
timed AS (SELECT user_id, ad_id, click_time AS c FROM clicks WHERE click_time IS NOT NULL),
paid AS (
  SELECT row_number() OVER () AS id, user_id, t
  FROM (SELECT user_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
        FROM user_visit_action
        WHERE (click_category_id IS NULL OR click_category_id = -1)
          AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL)
  WHERE t IS NOT NULL),
matched AS (
  SELECT id, ad_id, max(c) AS c FROM paid JOIN timed USING (user_id)
  WHERE c <= t AND c >= t - INTERVAL 72 HOUR GROUP BY id, ad_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY c DESC, ad_id) AS nth FROM matched),
followed AS (SELECT ad_id, count(*) AS payments, count(*) FILTER (WHERE nth = 1) AS last_click
             FROM ranked GROUP BY ad_id)
SELECT ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users,
       coalesce(any_value(payments), 0) AS payments,
       coalesce(any_value(last_click), 0) AS last_click_payments
FROM timed LEFT JOIN followed USING (ad_id) GROUP BY ad_id"""


def composite_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ads.composite_keys(_clicks(spark, folder))


COMPOSITE_KEYS_SQL = f"""WITH {_PARSE_CTE}
SELECT "partition", "offset",
       user_id || ':' || strftime(day, '%Y-%m-%d') || ':' || ad_id AS user_day_ad,
       strftime(day, '%Y-%m-%d') || ':' || area || ':' || city_name || ':' || ad_id
         AS day_area_city_ad
FROM clicks"""


def anti_join_blacklist(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks of users not on the externally kept blacklist."""
    t = Tables.of(spark, folder)
    return ads.anti_join_blacklist(ads.parse_ad_clicks(t.ad_records), t.blocked_users)


ANTI_JOIN_BLACKLIST_SQL = f"""WITH {_PARSE_CTE}
SELECT {_CLICK_COLUMNS} FROM clicks WHERE user_id NOT IN (SELECT user_id FROM blocked_users)"""


def _hourly_clicks(t: Tables) -> DataFrame:
    records = ads.with_hourly_batches(t.ad_records)
    return ads.parse_ad_records(records).where("accepted").select(*ads.CLICK_COLUMNS, "batch_id")


def blacklist_admitted_clicks(spark: SparkSession, folder: str,
                              params: ReportParams = MARCH_2026) -> DataFrame:
    """Clicks the blacklist job admits when the topic is replayed in hourly batches."""
    t = Tables.of(spark, folder)
    admitted = ads.admitted_clicks(_hourly_clicks(t), t.blocked_users, params.block_threshold)
    return admitted.select("partition", "offset", "user_id", "day", "ad_id")


BLACKLIST_ADMITTED_CLICKS_SQL = f"""WITH {_REPLAY_CTE}
SELECT "partition", "offset", user_id, day, ad_id
FROM live LEFT JOIN blocked_at USING (user_id) WHERE b IS NULL OR batch_id <= b"""


def replay_range(counts: DataFrame, root: str, first: int, last: int, write_id: int,
                 threshold: int = ads.BLOCK_THRESHOLD) -> None:
    """Publish the hourly batches ``first`` to ``last`` of ``counts`` as one write.

    It starts from the counters and the blacklist published before ``first``, so
    running a range again leaves the same tables.
    """
    spark = counts.sparkSession
    changed = ads.replay_counters(counts.where(F.col("batch_id").between(first, last)),
                                  st.read_blacklist(spark, root, upto=first - 1), threshold,
                                  st.read_counters(spark, root, upto=first - 1,
                                                   without=write_id))
    st.write_counters(changed, root, write_id)
    newly = (st.changed_counters(spark, root, write_id).where(F.col("click_count") >= threshold)
             .groupBy("user_id").agg(F.min("batch_id").alias("batch_id")))
    st.write_blacklist(newly, root, write_id)


def ad_state_tables(spark: SparkSession, folder: str, params: ReportParams = MARCH_2026,
                    hours: int = REPLAY_HOURS) -> DataFrame:
    """Publish the replayed blacklist job's counters and blacklist per hourly batch.

    The topic is read once, into counts per hour, and replayed in ranges of
    ``hours`` batches, each continuing from the published tables. Every changed counter and blocked user is written
    under its own batch id (the starting list under batch -1). The result is the
    counter table read back as of the last batch.
    """
    t = Tables.of(spark, folder)
    root = run_dir(spark, "ad-state")
    ads.batch_counts(_hourly_clicks(t)).write.parquet(f"{root}/hourly")
    counts = spark.read.parquet(f"{root}/hourly")
    st.create_state_tables(spark, root)
    st.write_blacklist(t.blocked_users, root, st.START_BATCH, batch_id=st.START_BATCH)
    first, last = counts.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first is not None:
        for write_id, start in enumerate(range(first, last + 1, hours)):
            replay_range(counts, root, start, start + hours - 1, write_id, params.block_threshold)
    return st.read_counters(spark, root)


AD_STATE_TABLES_SQL = f"""WITH {_REPLAY_CTE}
SELECT user_id, day, ad_id, sum(n) AS click_count
FROM per_batch LEFT JOIN blocked_at USING (user_id) WHERE b IS NULL OR batch_id <= b
GROUP BY user_id, day, ad_id"""
