"""Column expressions shared by the batch and streaming jobs."""

from shoptrail.functions.actions import (
    ACTION_CLICK,
    ACTION_ORDER,
    ACTION_PAY,
    ACTION_SEARCH,
    action_type,
    category_tokens,
    is_click,
    split_id_list,
    touched_categories,
)
from shoptrail.functions.time import epoch_ms_to_day, epoch_ms_to_timestamp, hour_index

__all__ = [
    "ACTION_CLICK", "ACTION_ORDER", "ACTION_PAY", "ACTION_SEARCH",
    "action_type", "category_tokens", "is_click", "split_id_list", "touched_categories",
    
    "epoch_ms_to_day", "epoch_ms_to_timestamp", "hour_index",
]
