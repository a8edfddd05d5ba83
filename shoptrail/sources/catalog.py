"""Catalog databases and managed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it is missing; an existing one keeps its location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}{where}")


def overwrite_table(df: DataFrame, database: str, table: str,
                    partition_by: Sequence[str] = ()) -> None:
    """Replace the managed table ``database.table`` with ``df`` (Parquet).

    Earlier contents are replaced, not appended to, so a rerun leaves the
    same rows. ``partition_by`` columns become directories, which later
    filters on them prune. Rows are first rebalanced on those columns, so a
    directory gets a few files instead of one per writing task, and AQE
    splits a directory that holds a large share of the rows.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"{_ident(database)}.{_ident(table)}")


def read_table(spark: SparkSession, database: str, table: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """A catalog table, with ``columns`` in the given order when named
    (partition columns are stored last)."""
    df = spark.table(f"{_ident(database)}.{_ident(table)}")
    return df.select(*columns) if columns else df


def replace_partition(df: DataFrame, database: str, table: str, column: str, value: str) -> None:
    """Replace the rows of ``database.table`` with ``value`` in its only partition
    column; ``df`` holds the other columns in the table's order. Without any row
    the partition is left empty."""
    text = value.replace("\\", "\\\\").replace("'", "\\'")
    df.sparkSession.sql(f"INSERT OVERWRITE TABLE {_ident(database)}.{_ident(table)} "
                        f"PARTITION ({_ident(column)} = '{text}') SELECT * FROM {{rows}}", rows=df)
