"""Ingest the ad-click topic: parse every record, keep malformed ones apart.

Accepted clicks are appended to a click table and rejects to a quarantine
table. A retried batch replaces what it wrote
(:mod:`shoptrail.sources.batch_tables`), so the tables equal a batch parse of everything read, however often the job is
stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.ads import parse_ad_records
from shoptrail.sources.batch_tables import (
    create_table, merge_appended, read_appended, write_batch)
from shoptrail.streaming import CONTINUOUS

CLICK_SCHEMA = ("partition int, offset long, click_time timestamp, day date, area string, "
                "city_name string, user_id string, ad_id string")
REJECT_SCHEMA = "partition int, offset long, value string"
CLICK_COLUMNS, REJECT_COLUMNS = ([field.split()[0] for field in schema.split(", ")]
                                 for schema in (CLICK_SCHEMA, REJECT_SCHEMA))


def start_ingest_job(records: DataFrame, clicks_path: str, rejects_path: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the job writing clicks to ``clicks_path`` and rejects to ``rejects_path``."""
    parsed = parse_ad_records(records)
    tables = ((clicks_path, CLICK_SCHEMA, CLICK_COLUMNS, "accepted"),
              (rejects_path, REJECT_SCHEMA, REJECT_COLUMNS, "NOT accepted"))
    for path, schema, _, _ in tables:
        create_table(records.sparkSession, path, schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for path, schema, columns, kept in tables:
            merge_appended(batch.sparkSession, path, schema, batch_id)
            write_batch(batch.where(kept).select(*columns), path, batch_id)
        batch.unpersist()

    return (parsed.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or CONTINUOUS)).start())


def read_ingested(spark: SparkSession, clicks_path: str) -> DataFrame:
    """The click table as written so far."""
    return read_appended(spark, clicks_path, CLICK_SCHEMA)


def read_quarantine(spark: SparkSession, rejects_path: str) -> DataFrame:
    """The rejected records as written so far."""
    return read_appended(spark, rejects_path, REJECT_SCHEMA)
