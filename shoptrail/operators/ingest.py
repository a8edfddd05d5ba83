"""Typing the raw action log into the fixed action table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import action_type, split_id_list
from shoptrail.schema import ID_LIST_COLUMNS, TYPED_ACTION_SCHEMA, conform_actions

DATE_FORMAT = "yyyy-MM-dd"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _times_parse() -> F.Column:
    return (F.try_to_date(F.col("date"), DATE_FORMAT).isNotNull()
            & F.try_to_timestamp(F.col("action_time"), F.lit(TIME_FORMAT)).isNotNull())


def type_actions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed action rows and the quarantined raw rows.

    A row is quarantined when its ``date`` does not parse as ``yyyy-MM-dd``
    or its ``action_time`` as ``yyyy-MM-dd HH:mm:ss`` (strictly: no
    impossible days, no extra text). Typed rows keep wall-clock times with no
    zone shift (``timestamp_ntz``); ``user_id`` is the integer its text
    spells, else null; ``-1`` click ids become null; id lists become arrays
    of their untrimmed non-empty tokens; ``action_type`` is added.
    """
    raw = conform_actions(raw)
    ok = F.coalesce(_times_parse(), F.lit(False))
    click_cat = F.when(F.col("click_category_id") != F.lit(-1), F.col("click_category_id"))
    click_prod = F.when(F.col("click_product_id") != F.lit(-1), F.col("click_product_id"))
    typed = raw.where(ok).select(
        F.to_date("date", DATE_FORMAT).alias("date"),
        F.col("user_id").try_cast("bigint").alias("user_id"),
        "session_id",
        "page_id",
        F.to_timestamp_ntz(F.col("action_time"), F.lit(TIME_FORMAT)).alias("action_time"),
        "search_keyword",
        click_cat.alias("click_category_id"),
        click_prod.alias("click_product_id"),
        *[split_id_list(c).alias(c) for c in ID_LIST_COLUMNS],
        "city_id",
        action_type(click_cat, "order_category_ids", "pay_category_ids").alias("action_type"),
    )
    typed = typed.select(*[F.col(f.name).cast(f.dataType) for f in TYPED_ACTION_SCHEMA.fields])
    return typed, raw.where(~ok)
