"""Running click counters per (user, day, ad) over the ad-click stream.

A streaming aggregate in update mode: each batch emits the counters it
changed, which are published under the batch id. Late clicks count toward
the day of their own click time however late they arrive, and nothing
expires, so the state holds one row per counter ever seen (RocksDB keeps it
off the heap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.ads import daily_ad_click_counts, parse_ad_clicks
from shoptrail.sources import state_tables as st
from shoptrail.sources.batch_tables import folder_of
from shoptrail.streaming import CONTINUOUS


def start_daily_counts_job(records: DataFrame, root: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Start the job; changed counters go to the counter table under ``root``."""
    counts = daily_ad_click_counts(parse_ad_clicks(records))

    def publish(changed: DataFrame, batch_id: int) -> None:
        st.merge_state(changed.sparkSession, root, batch_id)
        st.write_counters(changed, root, folder_of(batch_id), batch_id=batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or CONTINUOUS)).start())
