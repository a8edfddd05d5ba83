"""The ad-click topic as a batch table or a stream.

With Kafka connection settings the topic is read through Spark's Kafka source
(which needs the ``spark-sql-kafka`` package on the classpath); otherwise the
same record layout -- ``topic, partition, offset, timestamp, value`` -- is
read from Parquet files, which is how recorded topic dumps are replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.schema import AD_RECORD_SCHEMA

TOPIC = "ads_log"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any store that Spark reads, is a folder."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = located.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getFileStatus(located).isDirectory()


def _kafka_records(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("value").cast("string").alias("value"))


def ad_record_stream(spark: SparkSession, *, folder: str | None = None,
                     file_glob: str | None = None, max_files_per_trigger: int | None = None,
                     kafka_servers: str | None = None, topic: str = TOPIC,
                     starting_offsets: str = "earliest",
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of topic records.

    Kafka: subscribes to ``topic`` and starts from ``starting_offsets`` when
    the query has no checkpoint yet (later runs resume from the checkpoint).
    Files: watches ``folder`` for Parquet files matching ``file_glob``; each
    file is read once, in modification order.
    """
    if kafka_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return _kafka_records(reader.load())
    if not folder:
        raise ValueError("ad_record_stream needs kafka_servers or a folder")
    reader = spark.readStream.schema(AD_RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def ad_record_table(spark: SparkSession, *, path: str | None = None,
                    kafka_servers: str | None = None, topic: str = TOPIC) -> DataFrame:
    """All records of the topic as a batch DataFrame (a Parquet dump or Kafka)."""
    if kafka_servers:
        return _kafka_records(spark.read.format("kafka")
                              .option("kafka.bootstrap.servers", kafka_servers)
                              .option("subscribe", topic)
                              .option("startingOffsets", "earliest")
                              .option("endingOffsets", "latest").load())
    if not path:
        raise ValueError("ad_record_table needs kafka_servers or a path")
    return spark.read.schema(AD_RECORD_SCHEMA).parquet(path)
