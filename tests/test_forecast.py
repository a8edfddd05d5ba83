"""Forecasts and recommendations judged by what users did afterwards."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptrail.operators.forecast import purchase_forecast
from shoptrail.sources.tables import Tables
from tests.compare import data_dir


def _ranked_right(rows, key):
    """Share of (payer, other) pairs in which the payer ranks higher; ties count half."""
    payers = [r[key] for r in rows if r.paid]
    others = [r[key] for r in rows if not r.paid]
    return sum((p > o) + (p == o) / 2 for p in payers for o in others) / (len(payers) * len(others))


def test_later_actions_do_not_change_a_score(spark):
    t = Tables.of(spark, data_dir("sf0.001"))
    earlier = t.actions.where(F.col("action_time") < "2026-03-24")
    whole, cut = ({r.user_id: r.score for r in
                   purchase_forecast(a, t.users, date(2026, 3, 24)).collect()}
                  for a in (t.actions, earlier))
    assert whole and whole == pytest.approx(cut, abs=1e-5)


def test_forecast_without_payments_or_rows(spark):
    t = Tables.of(spark, data_dir("odd"))
    searches = t.actions.where("click_category_id = -1 AND order_category_ids IS NULL"
                               " AND pay_category_ids IS NULL")
    rows = purchase_forecast(searches, t.users, date(2026, 3, 24)).collect()
    assert rows and len({r.score for r in rows}) == 1 and not any(r.paid for r in rows)
    assert purchase_forecast(t.actions.limit(0), t.users, date(2026, 3, 24)).count() == 0
