"""Run parameters of the standard reports."""

from __future__ import annotations

from dataclasses import dataclass

from shoptrail.operators.cohort import AttributeFilter


@dataclass(frozen=True)
class ReportParams:
    """Cohort bounds, page flow, top-k sizes and the run id of one report run.

    Day bounds are inclusive ``yyyy-MM-dd`` text; ``None`` means unbounded.
    Age bounds are inclusive; 0 means unset.
    """

    start_date: str | None = None
    end_date: str | None = None
    start_age: int = 0
    end_age: int = 0
    flow: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 7)
    task_id: str = "task-0001"
    top_categories: int = 10
    top_sessions: int = 10
    top_products: int = 3
    block_threshold: int = 100


# The March 2026 reporting window over users aged 20 to 50.
MARCH_2026 = ReportParams(start_date="2026-03-03", end_date="2026-03-27",
                          start_age=20, end_age=50)

# Female engineers and teachers acting in the first ten cities on
# categories 1 to 3.
ATTRIBUTE_SEGMENT = AttributeFilter(
    professionals=("engineer", "teacher"), genders=("F",),
    city_ids=(110, 120, 130, 140, 150, 160, 170, 180, 190, 200),
    category_ids=("1", "2", "3"))
