"""Streaming jobs replayed over a recorded topic until it is drained.

Each job reads ``ads_log.parquet`` of the folder as a file stream from its
earliest record, runs until everything available is processed, and returns
its published output read back. Pass a Kafka source to the ``start_*``
functions of :mod:`shoptrail.streaming` to run the same jobs live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.schema import AD_RECORD_SCHEMA
from shoptrail.plans.params import MARCH_2026, ReportParams
from shoptrail.session import run_dir
from shoptrail.sources import state_tables as st
from shoptrail.sources.ad_topic import ad_record_stream, is_folder
from shoptrail.sources.tables import Tables
from shoptrail.streaming import AVAILABLE_NOW, live_blacklist
from shoptrail.streaming.blacklist import start_blacklist_job
from shoptrail.streaming.counts import start_daily_counts_job
from shoptrail.streaming.ingest import read_ingested, start_ingest_job
from shoptrail.streaming.live_blacklist import start_live_blacklist_job
from shoptrail.streaming.trend import read_trend, start_trend_job

TOPIC_TABLE = "ads_log.parquet"


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded topic, stored as one file or as a folder of part files."""
    table = f"{folder.rstrip('/')}/{TOPIC_TABLE}"
    if is_folder(spark, table):
        return ad_record_stream(spark, folder=table)
    return ad_record_stream(spark, folder=folder, file_glob=TOPIC_TABLE)


def ad_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records as the stream source delivers them, landed in a table.

    A Parquet file sink with a checkpoint: each record is written exactly
    once however often the landing job restarts.
    """
    root = run_dir(spark, "ad-records")
    query = (_topic_stream(spark, folder).writeStream.format("parquet")
             .option("path", f"{root}/records").option("checkpointLocation", f"{root}/checkpoint")
             .trigger(**AVAILABLE_NOW).start())
    query.awaitTermination()
    return spark.read.schema(AD_RECORD_SCHEMA).parquet(f"{root}/records")


AD_STREAM_SOURCE_SQL = "SELECT * FROM ads_log"


def ad_blacklist_stream(spark: SparkSession, folder: str,
                        params: ReportParams = MARCH_2026) -> DataFrame:
    """The final blacklist after the stream job has read the whole topic.

    The job runs a batch every two seconds and is stopped once it has caught up.
    """
    root = run_dir(spark, "ad-blacklist")
    query = start_blacklist_job(spark, _topic_stream(spark, folder),
                                Tables.of(spark, folder).blocked_users, root,
                                f"{root}/checkpoint", params.block_threshold)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return st.read_blacklist(spark, root)


AD_BLACKLIST_STREAM_SQL = """WITH r AS (SELECT string_split(value, ',') AS f FROM ads_log),
clicks AS (SELECT f[4] AS user_id, CAST(epoch_ms(TRY_CAST(f[1] AS BIGINT)) AS DATE) AS day,
                  f[5] AS ad_id
           FROM r WHERE regexp_full_match(f[1], '[0-9]+') AND len(f) >= 5 AND f[5] <> '')
SELECT user_id FROM blocked_users
UNION
SELECT user_id FROM clicks GROUP BY user_id, day, ad_id HAVING count(*) >= 100"""


def ad_live_blacklist_stream(spark: SparkSession, folder: str,
                             params: ReportParams = MARCH_2026) -> DataFrame:
    """Clicks admitted and withheld per user, day and ad, beside a growing blacklist."""
    root = run_dir(spark, "ad-live-blacklist")

    def listed() -> DataFrame:
        t = Tables.of(spark, folder)
        from_start = t.blocked_users.withColumn("listed_at", F.lit(None).cast("timestamp"))
        return from_start.unionByName(t.blacklist_additions.select("user_id", "listed_at"))

    start_live_blacklist_job(spark, _topic_stream(spark, folder), listed, root,
                             f"{root}/checkpoint", params.block_threshold,
                             trigger=AVAILABLE_NOW).awaitTermination()
    return live_blacklist.read_counters(spark, root)


AD_LIVE_BLACKLIST_STREAM_SQL = """WITH r AS (
  SELECT epoch_us("timestamp") // 3600000000 AS hour, string_split(value, ',') AS f FROM ads_log),
clicks AS (SELECT hour, f[4] AS user_id, CAST(epoch_ms(TRY_CAST(f[1] AS BIGINT)) AS DATE) AS day,
                  f[5] AS ad_id
           FROM r WHERE regexp_full_match(f[1], '[0-9]+') AND len(f) >= 5 AND f[5] <> ''),
listed AS (
  SELECT user_id, min(h) AS listed_from
  FROM (SELECT user_id, 0 AS h FROM blocked_users UNION ALL
        SELECT user_id, CAST(ceil(epoch_us(listed_at) / 3600000000) AS BIGINT)
        FROM blacklist_additions)
  GROUP BY user_id),
open_clicks AS (
  SELECT c.*, sum(1) OVER (PARTITION BY user_id, day, ad_id ORDER BY hour) AS total
  FROM clicks c LEFT JOIN listed USING (user_id) WHERE listed_from IS NULL OR hour < listed_from),
blocked AS (SELECT user_id, min(hour) AS last_hour FROM open_clicks WHERE total >= 100
            GROUP BY user_id),
judged AS (
  SELECT c.*, (listed_from IS NULL OR hour < listed_from)
              AND (last_hour IS NULL OR hour <= last_hour) AS let_in
  FROM clicks c LEFT JOIN listed USING (user_id) LEFT JOIN blocked USING (user_id))
SELECT user_id, day, ad_id, count(*) FILTER (WHERE let_in) AS admitted,
       count(*) FILTER (WHERE NOT let_in) AS withheld
FROM judged GROUP BY user_id, day, ad_id"""


def daily_ad_click_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Counters per (user, day, ad) after the stream job has read the whole topic."""
    root = run_dir(spark, "ad-counts")
    st.create_state_tables(spark, root)
    query = start_daily_counts_job(_topic_stream(spark, folder), root, f"{root}/checkpoint",
                                   trigger=AVAILABLE_NOW)
    query.awaitTermination()
    return st.read_counters(spark, root)


def ad_click_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The click table after the ingest job has read the whole topic."""
    root = run_dir(spark, "ad-ingest")
    query = start_ingest_job(_topic_stream(spark, folder), f"{root}/clicks",
                             f"{root}/quarantine", f"{root}/checkpoint",
                             trigger=AVAILABLE_NOW)
    query.awaitTermination()
    return read_ingested(spark, f"{root}/clicks")


def ad_click_trend_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each ad's clicks per hour, renewed every ten minutes, beside the hour before."""
    root = run_dir(spark, "ad-trend")
    query = start_trend_job(_topic_stream(spark, folder), f"{root}/windows",
                            f"{root}/checkpoint", trigger=AVAILABLE_NOW)
    query.awaitTermination()
    return read_trend(spark, f"{root}/windows")


AD_CLICK_TREND_STREAM_SQL = """WITH r AS (SELECT string_split(value, ',') AS f FROM ads_log),
clicks AS (SELECT epoch_ms(TRY_CAST(f[1] AS BIGINT)) AS t, f[5] AS ad_id FROM r
           WHERE regexp_full_match(f[1], '[0-9]+') AND len(f) >= 5 AND f[5] <> ''),
windows AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, t) - to_minutes(10 * s) AS window_start, ad_id,
         count(*) AS click_count
  FROM clicks, range(6) r(s) WHERE t IS NOT NULL GROUP BY ALL)
SELECT w.window_start, w.ad_id, w.click_count, coalesce(p.click_count, 0) AS previous_count
FROM windows w LEFT JOIN windows p
  ON p.ad_id = w.ad_id AND p.window_start = w.window_start - INTERVAL 1 HOUR"""
