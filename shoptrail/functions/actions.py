"""Expressions over the columns of one logged action.

An action row carries no type column; its type follows from which fields are
set. A click has a click category (``-1`` and null both mean "none"), else an
order has an order category list, else a payment has a payment list, else the
row is a search.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTION_CLICK = "click"
ACTION_ORDER = "order"
ACTION_PAY = "pay"
ACTION_SEARCH = "search"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_id_list(c: str | Column) -> Column:
    """Comma list to an array of its tokens, in order.

    Repeats stay, empty tokens drop and nothing is trimmed: ``'4,,9,'`` gives
    ``['4', '9']`` and ``' 4,9'`` gives ``[' 4', '9']``. Null stays null and a
    list with no token left gives an empty array.
    """
    return F.array_remove(F.split(_col(c), ",", -1), "")


def is_click(click_category_id: str | Column = "click_category_id") -> Column:
    c = _col(click_category_id)
    return c.isNotNull() & (c != F.lit(-1))


def action_type(click_category_id: str | Column = "click_category_id",
                order_category_ids: str | Column = "order_category_ids",
                pay_category_ids: str | Column = "pay_category_ids") -> Column:
    """``'click'``, ``'order'``, ``'pay'`` or ``'search'``; the first match wins."""
    return (F.when(is_click(click_category_id), F.lit(ACTION_CLICK))
            .when(_col(order_category_ids).isNotNull(), F.lit(ACTION_ORDER))
            .when(_col(pay_category_ids).isNotNull(), F.lit(ACTION_PAY))
            .otherwise(F.lit(ACTION_SEARCH)))


def category_tokens(click_category_id: str | Column = "click_category_id",
                    order_category_ids: str | Column = "order_category_ids",
                    pay_category_ids: str | Column = "pay_category_ids") -> Column:
    """The categories an action names, as text, repeats included.

    A click names its click category (as decimal text), an order every token
    of its order list, a payment every token of its payment list. A search
    names none (empty array).
    """
    return (F.when(is_click(click_category_id),
                   F.array(_col(click_category_id).cast("string")))
            .when(_col(order_category_ids).isNotNull(), split_id_list(order_category_ids))
            .when(_col(pay_category_ids).isNotNull(), split_id_list(pay_category_ids))
            .otherwise(F.array().cast("array<string>")))


def touched_categories(**kwargs) -> Column:
    """Like :func:`category_tokens`, but each category at most once."""
    return F.array_distinct(category_tokens(**kwargs))
