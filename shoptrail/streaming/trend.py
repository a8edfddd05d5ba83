"""Clicks per ad in sliding hours over the ad-click stream.

Each batch publishes the window counts that it changed; a retried batch replaces
them (:mod:`shoptrail.sources.batch_tables`). Counts only grow, so the largest published one is the
present one. Late clicks count in the windows of their own click time however
late they come; for that no window ever expires, and the state (one row per
window and ad) stays in the checkpointed state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.ads import LAST_EPOCH_MS, parse_ad_clicks
from shoptrail.sources.batch_tables import create_table, merge_latest, read_table, write_batch
from shoptrail.streaming import CONTINUOUS

HOUR, STEP = 3600, 600  # seconds
LAST_SECOND = LAST_EPOCH_MS // 1000
WINDOW_SCHEMA = "window_start timestamp, ad_id string, click_count long"


def _latest(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("window_start", "ad_id")
            .agg(F.max("click_count").alias("click_count"), F.max("batch_id").alias("batch_id")))


def window_starts() -> Column:
    """The starts, in seconds since the epoch, of the hours that hold ``click_time``.

    Counted in whole seconds, as the windows of the last times that a timestamp
    can hold would end beyond them.
    """
    seconds = F.unix_seconds("click_time")
    latest = seconds - F.pmod(seconds, F.lit(STEP))
    return F.array(*(latest - STEP * i for i in range(HOUR // STEP)))


def start_trend_job(records: DataFrame, path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Start the job; changed window counts go to ``path``."""
    counts = (parse_ad_clicks(records).where("click_time IS NOT NULL")
              .select("ad_id", F.explode(window_starts()).alias("start"))
              .groupBy("start", "ad_id").agg(F.count("*").alias("click_count"))
              .select(F.timestamp_seconds("start").alias("window_start"), "ad_id", "click_count"))
    create_table(records.sparkSession, path, WINDOW_SCHEMA)

    def publish(changed: DataFrame, batch_id: int) -> None:
        merge_latest(changed.sparkSession, path, WINDOW_SCHEMA, batch_id, _latest)
        write_batch(changed, path, batch_id)

    return (counts.writeStream.outputMode("update")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or CONTINUOUS)).start())


def read_trend(spark: SparkSession, path: str) -> DataFrame:
    """Each ad's clicks per window, and in the hour before it (0 if none)."""
    counts = _latest(read_table(spark, path, WINDOW_SCHEMA)).drop("batch_id")
    # A window's count is also the previous count of the window an hour later.
    own = counts.withColumn("previous_count", F.lit(0).cast("long"))
    # The last windows that a timestamp can hold have none.
    later = counts.where(F.unix_seconds("window_start") < LAST_SECOND - HOUR).select(
        F.timestamp_seconds(F.unix_seconds("window_start") + HOUR), "ad_id",
        F.lit(0).cast("long"), "click_count")
    return (own.union(later).groupBy("window_start", "ad_id")
            .agg(F.sum("click_count").alias("click_count"),
                 F.sum("previous_count").alias("previous_count"))
            .where("click_count > 0"))
