"""Cohort selection: which logged actions belong to the chosen users and days.

Bounds are inclusive and applied together. Day bounds compare the log's own
``date`` column (the day a row landed), so a late row counts on its landing
day, and a date bound can cut a session in two.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions import split_id_list


def user_key(c: str | Column = "user_id") -> Column:
    """The action's user id read as a decimal integer; null when it is not one."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("bigint")


def filter_date_range(actions: DataFrame, start: str | None = None,
                      end: str | None = None) -> DataFrame:
    """Rows whose ``date`` (``yyyy-MM-dd`` text) lies in ``[start, end]``.

    A bound that is ``None`` or empty does not apply. Text comparison of
    ``yyyy-MM-dd`` is date order, and it reaches the Parquet scan as a pushed
    filter (and prunes ``date`` partitions of a partitioned table).
    """
    if start:
        actions = actions.where(F.col("date") >= F.lit(start))
    if end:
        actions = actions.where(F.col("date") <= F.lit(end))
    return actions


def users_in_age_range(users: DataFrame, start_age: int = 0, end_age: int = 0) -> DataFrame:
    """User rows whose age lies in ``[start_age, end_age]``; a bound of 0 is unset.

    A null age never qualifies while a bound is set.
    """
    if start_age:
        users = users.where(F.col("age") >= F.lit(start_age))
    if end_age:
        users = users.where(F.col("age") <= F.lit(end_age))
    return users


def filter_age_range(users: DataFrame, start_age: int = 0, end_age: int = 0) -> DataFrame:
    """Distinct ``user_id`` of users whose age lies in ``[start_age, end_age]``."""
    return (users_in_age_range(users, start_age, end_age)
            .select("user_id").where(F.col("user_id").isNotNull()).distinct())


def join_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Actions whose user id is a ``user_id`` of ``users``.

    A left semi join: no user columns are added and a user listed twice does
    not multiply its actions, so the user side needs no de-duplication. Null,
    non-numeric and unknown ids drop.
    """
    keys = users.select(F.col("user_id").alias("_uid"))
    # Ids that are not numbers can never match; dropping them first keeps a
    # mass of anonymous rows from hashing into one shuffle partition.
    known = actions.where(user_key(actions["user_id"]).isNotNull())
    return known.join(keys, user_key(known["user_id"]) == keys["_uid"], "left_semi")


def cohort_actions(actions: DataFrame, users: DataFrame, start_date: str | None = None,
                   end_date: str | None = None, start_age: int = 0,
                   end_age: int = 0) -> DataFrame:
    """Actions of known users within the day and age bounds, columns unchanged."""
    dated = filter_date_range(actions, start_date, end_date)
    return join_users(dated, users_in_age_range(users, start_age, end_age))


@dataclass(frozen=True)
class AttributeFilter:
    """Filters on user and action attributes.

    Values within one field are alternatives and all given fields must hold;
    an empty field does not apply. Professions and genders match the user;
    city ids, keywords and categories match the action row. A category
    matches the click category (as text) or a token of either id list.
    """

    professionals: Sequence[str] = field(default_factory=tuple)
    genders: Sequence[str] = field(default_factory=tuple)
    city_ids: Sequence[int] = field(default_factory=tuple)
    keywords: Sequence[str] = field(default_factory=tuple)
    category_ids: Sequence[str] = field(default_factory=tuple)


def cohort_by_attributes(actions: DataFrame, users: DataFrame, flt: AttributeFilter,
                         start_date: str | None = None, end_date: str | None = None,
                         start_age: int = 0, end_age: int = 0) -> DataFrame:
    """Actions passing the day, age and attribute filters, columns unchanged."""
    acts = filter_date_range(actions, start_date, end_date)
    if flt.city_ids:
        acts = acts.where(F.col("city_id").isin(list(flt.city_ids)))
    if flt.keywords:
        acts = acts.where(F.col("search_keyword").isin(list(flt.keywords)))
    if flt.category_ids:
        wanted = F.array(*[F.lit(str(c)) for c in flt.category_ids])
        acts = acts.where(
            F.col("click_category_id").cast("string").isin(list(map(str, flt.category_ids)))
            | F.coalesce(F.arrays_overlap(split_id_list("order_category_ids"), wanted), F.lit(False))
            | F.coalesce(F.arrays_overlap(split_id_list("pay_category_ids"), wanted), F.lit(False)))
    people = users_in_age_range(users, start_age, end_age)
    if flt.professionals:
        people = people.where(F.col("professional").isin(list(flt.professionals)))
    if flt.genders:
        people = people.where(F.col("gender").isin(list(flt.genders)))
    return join_users(acts, people)
