"""Plan shapes: no Python and no cartesian products in batch jobs, filters and
column pruning at the scan, per-group limits before the shuffle, and results
that do not depend on partitioning."""

import re

import pytest
from shoptrail.plans import actions, ads
from tests.compare import data_dir, plan_text

BATCH_JOBS = [actions.category_top10, actions.category_top_sessions, actions.page_conversion,
              actions.area_product_top3, actions.cohort_by_attributes, actions.intersect_id_lists,
              ads.daily_ad_click_counts, ads.blacklist_admitted_clicks]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_plans_stay_in_the_jvm(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_cohort_filter_reaches_the_scan(spark):
    plan = plan_text(actions.cohort_actions(spark, data_dir("sf0.001")), "formatted")
    pushed = [line for line in plan.splitlines()
              if line.startswith("PushedFilters") and "date" in line][0]
    assert "GreaterThanOrEqual(date,2026-03-03)" in pushed
    assert "LessThanOrEqual(date,2026-03-27)" in pushed
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_only_needed_columns_are_read(spark):
    plan = plan_text(actions.category_counts(spark, data_dir("sf0.001")))
    assert ("ReadSchema: struct<click_category_id:bigint,order_category_ids:string,"
            "pay_category_ids:string>") in plan


def test_top_sessions_limit_before_shuffle(spark):
    plan = plan_text(actions.category_top_sessions(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def _held_while_reading(df):
    """The plan's steps between the first table it names and the shuffle above it."""
    above, scan, _ = plan_text(df).partition("FileScan")
    assert scan and "Exchange" in above
    return above.rpartition("Exchange")[2]


def test_reach_totals_multiply_rows_in_steps(spark):
    plan = plan_text(ads.ad_reach_totals(spark, data_dir("sf0.001")))
    copies = [line.count("], [") for line in plan.splitlines() if "Expand [" in line]
    assert copies and max(copies) <= 4


def test_conversions_hold_no_clicks_while_reading_and_spread_a_busy_user(spark):
    report = ads.ad_conversions(spark, data_dir("sf0.001"))
    assert "Aggregate" not in _held_while_reading(report)
    assert "hashpartitioning(user_id" in plan_text(report)
    assert not re.search(r"hashpartitioning\(user_id#\d+, \d+\)", plan_text(report))


def test_jobs_without_broadcasts(spark):
    """With broadcasts off, the jobs take shuffle joins and give the same rows,
    and page transitions shuffle the log once and join nothing."""
    from tests.compare import assert_same, duck

    folder = data_dir("odd")
    con = duck(folder)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = actions.cohort_actions(spark, folder)
        assert "SortMergeJoin" in plan_text(df)
        assert_same(df, con, actions.COHORT_ACTIONS_SQL)
        assert_same(actions.area_product_top3(spark, folder), con, actions.AREA_PRODUCT_TOP3_SQL)
        assert_same(ads.anti_join_blacklist(spark, folder), con, ads.ANTI_JOIN_BLACKLIST_SQL)
        moves = actions.page_conversion(spark, folder)
        moves.collect()
        final = plan_text(moves).split("== Initial Plan ==")[0]
        assert final.count("SortMergeJoin") == 1 and "ReusedExchange" in final
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
