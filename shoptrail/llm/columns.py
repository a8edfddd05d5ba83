"""Keep a table's own columns apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with all but the ``used`` columns under neutral names, and a
    function that selects the columns of ``docs`` again, by name and in order."""
    others = {name: f"column_{i}" for i, name in enumerate(docs.columns) if name not in used}

    def restore(result: DataFrame) -> DataFrame:
        return result.select(*(F.col(others.get(name, name)).alias(name)
                               for name in docs.columns))

    return docs.withColumnsRenamed(others), restore
