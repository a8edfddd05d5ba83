"""The ad blacklist job beside a blacklist that people extend while it runs.

The topic is worked through in hourly batches of its broker times. A click is
withheld if its user is on the blacklist when the hour begins: listed by others
by then, or blocked by the job after an earlier hour. A micro-batch may hold
many hours; all of them are worked out at once
(:func:`shoptrail.operators.ads.replay_batches`), each against the blacklist as
of its own beginning. An hour may also be spread over several micro-batches, as
long as no micro-batch returns to an hour that a later one has begun to follow.

Two tables are published, with the state after each hour:

* ``counters``  -- ``user_id, day, ad_id, admitted, withheld, hour``: totals of
  the counters that an hour changed.
* ``blacklist`` -- ``user_id, from_hour``: the first hour in which a user is withheld.

Hours count from the epoch. A micro-batch writes under its own id and reads only
earlier ones, so running it again after a failure leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.ads import (
    BEFORE_ALL, BLOCK_THRESHOLD, COUNTER_KEY, batch_counts, first_batch_from, parse_ad_records,
    replay_batches, with_hourly_batches)
from shoptrail.sources.batch_tables import (
    create_table, folder_of, merge_latest, read_table, write_batch)
from shoptrail.sources.state_tables import blacklist_path, counters_path, days_of, on_days
from shoptrail.streaming import CONTINUOUS

COUNTER_SCHEMA = "user_id string, day date, ad_id string, admitted long, withheld long, hour long"
BLACKLIST_SCHEMA = "user_id string, from_hour long"


def _latest_counters(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("admitted", "withheld", "hour", "batch_id"),
                    F.struct("batch_id", "hour"))
    return rows.groupBy(*COUNTER_KEY).agg(last.alias("last")).select(*COUNTER_KEY, "last.*")


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.min("from_hour").alias("from_hour"),
                                       F.min("batch_id").alias("batch_id"))


def read_counters(spark: SparkSession, root: str, hour: int | None = None) -> DataFrame:
    """Clicks admitted and withheld per user, day and ad, as of the end of ``hour``."""
    rows = read_table(spark, counters_path(root), COUNTER_SCHEMA)
    if hour is not None:
        rows = rows.where(F.col("hour") <= hour)
    return _latest_counters(rows).select(*COUNTER_KEY, "admitted", "withheld")


def read_blacklist(spark: SparkSession, root: str, hour: int | None = None) -> DataFrame:
    """Users withheld in ``hour`` (default: from some hour on), with their first such hour."""
    users = _earliest(read_table(spark, blacklist_path(root), BLACKLIST_SCHEMA)).drop("batch_id")
    return users if hour is None else users.where(F.col("from_hour") <= hour)


def process_batch(root: str, listed: Callable[[], DataFrame], threshold: int = BLOCK_THRESHOLD):
    """A ``foreachBatch`` step; ``listed`` gives ``user_id`` and ``listed_at`` of
    the outside blacklist (null: from the start) and is called for each batch."""

    def process(records: DataFrame, batch_id: int) -> None:
        spark, folder = records.sparkSession, folder_of(batch_id)
        merge_latest(spark, counters_path(root), COUNTER_SCHEMA, batch_id, _latest_counters,
                     by=["day"])
        merge_latest(spark, blacklist_path(root), BLACKLIST_SCHEMA, batch_id, _earliest)

        clicks = parse_ad_records(with_hourly_batches(records)).where("accepted")
        counts = batch_counts(clicks).persist()
        earlier = on_days(
            read_table(spark, counters_path(root), COUNTER_SCHEMA)
            .where((F.col("batch_id") < batch_id) & (F.col("write_id") != folder)), days_of(counts))
        published = (read_table(spark, blacklist_path(root), BLACKLIST_SCHEMA)
                     .where((F.col("batch_id") < batch_id) & (F.col("write_id") != folder))
                     .select("user_id", "from_hour"))
        outside = listed().select("user_id", F.coalesce(first_batch_from("listed_at"),
                                                        F.lit(BEFORE_ALL)).alias("from_hour"))
        barred = published.union(outside)
        changed = replay_batches(counts, threshold, barred.withColumnRenamed("from_hour", "from_batch"),
                                 _latest_counters(earlier)).persist()
        write_batch(changed.select(*COUNTER_KEY, "admitted", "withheld",
                                   F.col("batch_id").alias("hour")),
                    counters_path(root), batch_id, by=["day"])
        blocked = (changed.where("blocked_batch IS NOT NULL")
                   .groupBy("user_id").agg((F.min("blocked_batch") + 1).alias("from_hour")))
        new = outside.union(blocked).join(published, ["user_id", "from_hour"], "left_anti")
        write_batch(new.distinct(), blacklist_path(root), batch_id)
        changed.unpersist()
        counts.unpersist()

    return process


def start_live_blacklist_job(spark: SparkSession, records: DataFrame,
                             listed: Callable[[], DataFrame], root: str, checkpoint: str,
                             threshold: int = BLOCK_THRESHOLD,
                             trigger: dict | None = None) -> StreamingQuery:
    """Start the job; its tables go under ``root``, offsets under ``checkpoint``."""
    create_table(spark, counters_path(root), COUNTER_SCHEMA)
    create_table(spark, blacklist_path(root), BLACKLIST_SCHEMA)
    return (records.writeStream.foreachBatch(process_batch(root, listed, threshold))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or CONTINUOUS)).start())
