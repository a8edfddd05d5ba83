"""Tables that a streaming job writes batch by batch, in a bounded set of folders.

Each batch writes its rows to one of :data:`MERGE_EVERY` folders in turn and
replaces what lies there. Before the first folder is used again, the rows of
the whole turn are merged into one folder. A merge that is already complete is
not repeated, so a batch that runs again, before or after one, leaves the same
table.

``write_id`` names the folder and ``batch_id`` the batch of a row. Rows stay in
their first folder until it is used again, so they can lie in the table twice:
readers take the latest row of each key (:func:`merge_latest`) or use
:func:`read_appended` (:func:`merge_appended`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 100  # batches


def create_table(spark: SparkSession, path: str, schema: str) -> None:
    """Make the table exist, empty, so that it can be read before the first batch."""
    (spark.createDataFrame([], f"{schema}, batch_id long, write_id long")
     .write.mode("append").partitionBy("write_id").parquet(path))


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id long, write_id long").parquet(path)


def write_folder(df: DataFrame, path: str, write_id: int, by: Sequence[str] = ()) -> None:
    """Replace one folder; ``df`` has a ``batch_id`` and does not read that folder.

    ``by`` names columns whose values get folders of their own inside it.
    """
    # A rebalance lets AQE size the output files and split a heavy write.
    (df.hint("rebalance", *by).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*by)
     .parquet(f"{path}/write_id={write_id}"))


def _is_written(spark: SparkSession, path: str, write_id: int) -> bool:
    """Whether the last write to a folder was completed."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/write_id={write_id}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def folder_of(batch_id: int) -> int:
    """The ``write_id`` that a streaming batch writes to."""
    return batch_id % MERGE_EVERY


def write_batch(df: DataFrame, path: str, batch_id: int, by: Sequence[str] = ()) -> None:
    """Write the rows of one streaming batch."""
    write_folder(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path,
                 folder_of(batch_id), by)


def _merge(table: DataFrame, merged: DataFrame, path: str, batch_id: int, write_id: int,
           by: Sequence[str] = ()) -> None:
    """Write ``merged`` to a folder, unless it already holds rows of the last turn."""
    done = table.where((F.col("write_id") == write_id)
                       & (F.col("batch_id") >= batch_id - MERGE_EVERY))
    if not _is_written(table.sparkSession, path, write_id) or done.isEmpty():
        write_folder(merged, path, write_id, by)


def merge_latest(spark: SparkSession, path: str, schema: str, batch_id: int,
                 latest: Callable[[DataFrame], DataFrame], by: Sequence[str] = ()) -> None:
    """Call before batch ``batch_id`` of a table whose later rows replace earlier ones.

    ``latest`` reduces rows to the present ones, ``batch_id`` included. They go
    to one of two folders in turn, so the table never has more than these and
    those of the batches.
    """
    turn, nth = divmod(batch_id, MERGE_EVERY)
    if turn and not nth:
        table, target = read_table(spark, path, schema), MERGE_EVERY + turn % 2
        # What the target holds was merged again a turn ago, into the other folder.
        rows = table.where((F.col("batch_id") < batch_id) & (F.col("write_id") != target))
        _merge(table, latest(rows), path, batch_id, target, by)


def merge_appended(spark: SparkSession, path: str, schema: str, batch_id: int) -> None:
    """Call before batch ``batch_id`` of a table that only gains rows.

    Every turn of batches ends up in a folder of its own.
    """
    turn, nth = divmod(batch_id, MERGE_EVERY)
    if turn and not nth:
        table = read_table(spark, path, schema)
        last_turn = table.where((F.col("write_id") < MERGE_EVERY)
                                & F.col("batch_id").between(batch_id - MERGE_EVERY, batch_id - 1))
        _merge(table, last_turn.drop("write_id"), path, batch_id, MERGE_EVERY + turn - 1)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of a table that only gains rows, each once."""
    # A turn's rows share one home, so they stay where they are: the few homes go to them.
    rows = read_table(spark, path, schema)
    home = F.floor(F.col("batch_id") / MERGE_EVERY) + MERGE_EVERY
    merged = (rows.where(F.col("write_id") >= MERGE_EVERY)
              .select(F.col("write_id").alias("home")).distinct())
    fresh = (rows.where(F.col("write_id") < MERGE_EVERY).withColumn("home", home)
             .join(F.broadcast(merged), "home", "left_anti").drop("home"))
    return (rows.where(F.col("write_id") >= MERGE_EVERY).unionByName(fresh)
            .drop("batch_id", "write_id"))
