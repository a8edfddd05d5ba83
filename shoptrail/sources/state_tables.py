"""The blacklist job's published state: counters and blacklist per batch id.

Both tables live under one root folder:

* ``counters``  -- ``user_id, day, ad_id, click_count, batch_id``: the
  counters a batch changed, with their totals after that batch.
* ``blacklist`` -- ``user_id, batch_id``: the users a batch blocked; the
  starting list sits under batch ``-1``.

Rows are stored in one folder per write, ``write_id=<n>``, and the counters in
it by day, so that a batch reads only the days its clicks fall on. A bulk replay writes
many batches at once; a streaming job writes each micro-batch to one of a fixed
number of folders in turn, and :func:`merge_state` keeps what they held before
(:mod:`shoptrail.sources.batch_tables`). A write replaces its folder, so writing
one batch twice leaves the same table. Readers take the latest counter per key
and the union of blacklist additions, optionally only up to a batch id: the
snapshot the next batch is filtered by. After a merge, counters can be read as
of batches since then only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.ads import COUNTER_KEY
from shoptrail.sources.batch_tables import create_table, merge_latest, read_table, write_folder

START_BATCH = -1
COUNTER_SCHEMA = "user_id string, day date, ad_id string, click_count long"
BLACKLIST_SCHEMA = "user_id string"


def counters_path(root: str) -> str:
    return f"{root.rstrip('/')}/counters"


def blacklist_path(root: str) -> str:
    return f"{root.rstrip('/')}/blacklist"


def _write(df: DataFrame, path: str, write_id: int, batch_id: int | None,
           by: Sequence[str] = ()) -> None:
    if batch_id is not None:
        df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    write_folder(df, path, write_id, by)


def create_state_tables(spark: SparkSession, root: str) -> None:
    """Make both tables exist (empty) so readers work before the first batch."""
    create_table(spark, counters_path(root), COUNTER_SCHEMA)
    create_table(spark, blacklist_path(root), BLACKLIST_SCHEMA)


def _latest_counters(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(*COUNTER_KEY)
            .agg(F.max_by("click_count", "batch_id").alias("click_count"),
                 F.max("batch_id").alias("batch_id")))


def merge_state(spark: SparkSession, root: str, batch_id: int) -> None:
    """Call before micro-batch ``batch_id`` reads or writes the tables."""
    merge_latest(spark, counters_path(root), COUNTER_SCHEMA, batch_id, _latest_counters,
                 by=["day"])
    merge_latest(spark, blacklist_path(root), BLACKLIST_SCHEMA, batch_id,
                 lambda rows: rows.groupBy("user_id").agg(F.min("batch_id").alias("batch_id")))


def write_counters(changed: DataFrame, root: str, write_id: int,
                   batch_id: int | None = None) -> None:
    """Publish changed counters of one batch (``batch_id``) or of many
    (a ``batch_id`` column) as the write ``write_id``."""
    cols = [*COUNTER_KEY, "click_count"] + ([] if batch_id is not None else ["batch_id"])
    _write(changed.select(*cols), counters_path(root), write_id, batch_id, by=["day"])


def write_blacklist(users: DataFrame, root: str, write_id: int,
                    batch_id: int | None = None) -> None:
    """Publish blacklist additions of one batch or of many, as ``write_id``."""
    cols = ["user_id"] + ([] if batch_id is not None else ["batch_id"])
    _write(users.select(*cols), blacklist_path(root), write_id, batch_id)


def days_of(clicks: DataFrame) -> list[str | None]:
    """The different days of some clicks, as text: one value per calendar day."""
    return [row["day"] for row in clicks.select(F.col("day").cast("string")).distinct().collect()]


def on_days(rows: DataFrame, days: Sequence[str | None]) -> DataFrame:
    """The rows of ``days``; of a table stored by day, only their folders are read."""
    dated = F.col("day").isin([F.lit(d).cast("date") for d in days if d is not None])
    return rows.where(dated | F.col("day").isNull() if None in days else dated)


def read_counters(spark: SparkSession, root: str, upto: int | None = None,
                  days: Sequence[str | None] | None = None,
                  without: int | None = None) -> DataFrame:
    """The counter table as of batch ``upto`` (default: the latest batch).

    ``days`` restricts it to some days, and ``without`` names a write that is
    about to be replaced and so is not read.
    """
    rows = read_table(spark, counters_path(root), COUNTER_SCHEMA)
    if without is not None:
        rows = rows.where(F.col("write_id") != without)
    if days is not None:
        rows = on_days(rows, days)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= F.lit(upto))
    return _latest_counters(rows).drop("batch_id")


def changed_counters(spark: SparkSession, root: str, write_id: int) -> DataFrame:
    """The counters that one write changed."""
    return (read_table(spark, counters_path(root), COUNTER_SCHEMA)
            .where(F.col("write_id") == F.lit(write_id)))


def read_blacklist(spark: SparkSession, root: str, upto: int | None = None,
                   without: int | None = None) -> DataFrame:
    """Blocked users as of batch ``upto`` (default: all batches), each once."""
    rows = read_table(spark, blacklist_path(root), BLACKLIST_SCHEMA)
    if without is not None:
        rows = rows.where(F.col("write_id") != without)
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= F.lit(upto))
    return rows.select("user_id").distinct()
