"""Readers for the fact and dimension tables.

Every report takes DataFrames, so the same code runs on a folder of Parquet
files, on catalog tables or on rows built in a test. These helpers bind the
tables to their fixed schemas by column name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoptrail import schema as S

SCHEMAS = {
    "user_visit_action": S.RAW_ACTION_SCHEMA,
    "user_info": S.USER_SCHEMA,
    "city_info": S.CITY_SCHEMA,
    "product_info": S.PRODUCT_SCHEMA,
    "ads_log": S.AD_RECORD_SCHEMA,
    "blocked_users": S.BLOCKED_USER_SCHEMA,
    "blacklist_additions": S.BLACKLIST_ADDITION_SCHEMA,
}


def parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` bound to the table's schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return S.conform(df, SCHEMAS[name]) if name in SCHEMAS else df


def catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A catalog table ``<database>.<name>`` bound to the table's schema."""
    df = spark.table(f"{database}.{name}")
    return S.conform(df, SCHEMAS[name]) if name in SCHEMAS else df


@dataclass(frozen=True)
class Tables:
    """Lazy access to the input tables of one location.

    ``folder`` names a directory of ``<table>.parquet`` files; ``database``
    names a catalog database instead. With both, tables that the database
    does not hold come from the folder.
    """

    spark: SparkSession
    folder: str | None = None
    database: str | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: str | Tables) -> Tables:
        """The tables of a folder; a ``Tables`` object is returned as it is."""
        return source if isinstance(source, cls) else cls(spark, source)

    def __getitem__(self, name: str) -> DataFrame:
        if self.database and (not self.folder
                              or self.spark.catalog.tableExists(f"{self.database}.{name}")):
            return catalog_table(self.spark, self.database, name)
        if self.folder:
            return parquet_table(self.spark, self.folder, name)
        raise ValueError("Tables needs a folder or a database")

    def register_views(self, names=tuple(SCHEMAS)) -> list[str]:
        """Name each input table as a temporary view of the session, for SQL."""
        for name in names:
            self[name].createOrReplaceTempView(name)
        return list(names)

    @property
    def actions(self) -> DataFrame:
        return self["user_visit_action"]

    @property
    def users(self) -> DataFrame:
        return self["user_info"]

    @property
    def cities(self) -> DataFrame:
        return self["city_info"]

    @property
    def products(self) -> DataFrame:
        return self["product_info"]

    @property
    def ad_records(self) -> DataFrame:
        return self["ads_log"]

    @property
    def blocked_users(self) -> DataFrame:
        return self["blocked_users"]

    @property
    def blacklist_additions(self) -> DataFrame:
        return self["blacklist_additions"]
