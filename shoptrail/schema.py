"""Fixed schemas of the raw inputs and of the typed action table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The action log as delivered: ids as text, times as sortable text, id lists
# as comma-separated text.
RAW_ACTION_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])
ACTION_COLUMNS = [f.name for f in RAW_ACTION_SCHEMA.fields]
ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]

# The typed action table written by the ingest job.
TYPED_ACTION_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.TimestampNTZType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.ArrayType(T.StringType())),
    T.StructField("order_product_ids", T.ArrayType(T.StringType())),
    T.StructField("pay_category_ids", T.ArrayType(T.StringType())),
    T.StructField("pay_product_ids", T.ArrayType(T.StringType())),
    T.StructField("city_id", T.LongType()),
    T.StructField("action_type", T.StringType()),
])

USER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("gender", T.StringType()),
])
CITY_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])
PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])
# One delivered record of the ad-click topic, as a Kafka source gives it.
AD_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
BLOCKED_USER_SCHEMA = T.StructType([T.StructField("user_id", T.StringType())])
BLACKLIST_ADDITION_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a DataFrame to ``schema`` by column name, casting each column.

    Extra columns are dropped and the result has exactly the schema's columns
    in its order, so every later step sees one fixed layout. Id lists stored
    as arrays become comma lists.
    """
    def bound(field: T.StructField) -> Column:
        column = F.col(field.name)
        if isinstance(df.schema[field.name].dataType, T.ArrayType):
            column = F.array_join(column, ",")
        return column.cast(field.dataType).alias(field.name)

    return df.select(*(bound(field) for field in schema.fields))


def conform_actions(df: DataFrame) -> DataFrame:
    """The action log bound to :data:`RAW_ACTION_SCHEMA`."""
    return conform(df, RAW_ACTION_SCHEMA)
