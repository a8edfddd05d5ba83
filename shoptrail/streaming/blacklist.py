"""The ad blacklist job: drop clicks of blocked users, count, block offenders.

Its output filters its own input, so every batch reads the published state as
of the batch before it (:mod:`shoptrail.sources.state_tables`): clicks of
blocked users are dropped, the rest are counted per user, day and ad and added
to the earlier totals of the same days, and users with a total at the threshold are blocked
from the next batch on. Clicks are counted before they are shuffled, so a
heavy user costs one row per task and counter.

A batch writes under its own batch id and reads only earlier ones, so running
it again after a failure leaves the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.ads import (
    BLOCK_THRESHOLD, anti_join_blacklist, daily_ad_click_counts, parse_ad_clicks)
from shoptrail.sources import state_tables as st
from shoptrail.sources.batch_tables import folder_of
from shoptrail.streaming import CONTINUOUS


def updated_counters(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """A batch's ``new`` click counts with the ``earlier`` totals added."""
    new, old = new.alias("new"), earlier.alias("old")
    same = ((F.col("new.user_id") == F.col("old.user_id"))
            & F.col("new.day").eqNullSafe(F.col("old.day"))
            & (F.col("new.ad_id") == F.col("old.ad_id")))
    total = F.col("new.click_count") + F.coalesce("old.click_count", F.lit(0))
    return new.join(old, same, "left").select("new.user_id", "new.day", "new.ad_id",
                                              total.alias("click_count"))


def process_batch(root: str, threshold: int = BLOCK_THRESHOLD,
                  listed: Callable[[], DataFrame] | None = None):
    """A ``foreachBatch`` step that applies the rules to one batch of records.

    ``listed`` returns the users (``user_id``) that others keep on a blacklist
    of their own; it is called afresh for each batch.
    """

    def process(records: DataFrame, batch_id: int) -> None:
        spark, folder = records.sparkSession, folder_of(batch_id)
        st.merge_state(spark, root, batch_id)
        blocked = st.read_blacklist(spark, root, upto=batch_id - 1, without=folder)
        if listed:
            blocked = blocked.union(listed().select("user_id"))
        clicks = anti_join_blacklist(parse_ad_clicks(records), blocked)
        new = daily_ad_click_counts(clicks).persist()
        earlier = st.read_counters(spark, root, upto=batch_id - 1, days=st.days_of(new),
                                   without=folder)
        st.write_counters(updated_counters(new, earlier), root, folder, batch_id=batch_id)
        new.unpersist()
        reached = (st.changed_counters(spark, root, folder)
                   .where((F.col("batch_id") == batch_id) & (F.col("click_count") >= threshold))
                   .select("user_id").distinct())
        st.write_blacklist(reached, root, folder, batch_id=batch_id)

    return process


def start_blacklist_job(spark: SparkSession, records: DataFrame, starting_blacklist: DataFrame,
                        root: str, checkpoint: str, threshold: int = BLOCK_THRESHOLD,
                        trigger: dict | None = None, query_name: str | None = None,
                        listed: Callable[[], DataFrame] | None = None) -> StreamingQuery:
    """Start the job; state tables go under ``root``, offsets under ``checkpoint``.

    The default trigger runs a batch every two seconds until the query is
    stopped. ``listed`` gives an outside blacklist, read for every batch.
    """
    st.create_state_tables(spark, root)
    st.write_blacklist(starting_blacklist, root, st.START_BATCH, batch_id=st.START_BATCH)
    writer = (records.writeStream.foreachBatch(process_batch(root, threshold, listed))
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or CONTINUOUS)))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
