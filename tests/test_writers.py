"""Catalog, JDBC and ingest writers: round trips, reruns, kept definitions.

JDBC runs against embedded in-memory Derby databases that exist only inside
the test's JVM.
"""

import uuid

from pyspark.sql import functions as F

from shoptrail.operators.ingest import type_actions
from shoptrail.plans import nightly
from shoptrail.schema import RAW_ACTION_SCHEMA, TYPED_ACTION_SCHEMA
from shoptrail.session import run_dir
from shoptrail.sources import catalog


def test_ingest_quarantines_bad_times(spark):
    names = [f.name for f in RAW_ACTION_SCHEMA.fields]
    good = dict.fromkeys(names)
    good.update(date="2026-03-02", user_id="12", session_id="s", page_id=1,
                action_time="2026-03-02 10:11:12", click_category_id=-1, click_product_id=-1,
                order_category_ids="4,,9,")
    bad_day = dict(good, date="2026-02-30")
    bad_time = dict(good, action_time="2026-03-02T10:11:12")
    anonymous = dict(good, user_id="anonymous", click_category_id=5, click_product_id=0)
    raw = spark.createDataFrame([tuple(r[n] for n in names)
                                 for r in (good, bad_day, bad_time, anonymous, good)],
                                RAW_ACTION_SCHEMA)
    typed, quarantine = type_actions(raw)
    assert [(f.name, f.dataType) for f in typed.schema.fields] == \
        [(f.name, f.dataType) for f in TYPED_ACTION_SCHEMA.fields]
    rows = typed.orderBy("action_type").collect()
    assert [r.action_type for r in rows] == ["click", "order", "order"]
    assert rows[0].user_id is None and rows[0].click_product_id == 0
    assert rows[1].click_category_id is None and rows[1].order_category_ids == ["4", "9"]
    assert str(rows[1].action_time) == "2026-03-02 10:11:12"
    assert sorted(r.date for r in quarantine.collect()) == ["2026-02-30", "2026-03-02"]


def _raw_actions(spark, rows):
    """Made-up raw actions with a date, a time, a session and a click category."""
    given = spark.createDataFrame(
        rows, "date string, action_time string, session_id string, click_category_id long")
    return given.select("*", *(F.lit(None).cast(f.dataType).alias(f.name)
                               for f in RAW_ACTION_SCHEMA.fields if f.name not in given.columns))


def test_a_day_loaded_again_replaces_itself_and_bad_rows_are_kept_apart(spark):
    # Two good rows, a bad time, two bad days, no day, and a day of the year 0.
    at = "2026-03-05 10:00:00"
    landed = _raw_actions(spark, [
        ("2026-03-05", at, "a", 1), ("2026-03-06", at, "b", 2), ("2026-03-06", "soon", "c", 3),
        ("it's", at, "d", 4), ("2026-02-30", at, "d", 4), (None, at, "e", 5),
        ("0000-03-05", at, "f", 6)])
    catalog.create_database(spark, "nightly_test", run_dir(spark, "nightly-test"))
    nightly.create_tables(spark, "nightly_test")

    def stored(table):
        return sorted((r["date"] or "", r["session_id"]) for r in spark.table(
            f"nightly_test.{table}").select(F.col("date").cast("string"), "session_id").collect())

    for day in ("0000-03-05", "2026-03-05", "2026-03-06", nightly.NO_DAY, "2026-03-06"):
        nightly.load_day(landed, day, "nightly_test")
    good = [("0000-03-05", "f"), ("2026-03-05", "a"), ("2026-03-06", "b")]
    assert stored(nightly.ACTIONS) == good
    assert stored(nightly.QUARANTINE) == [("", "e"), ("2026-02-30", "d"), ("2026-03-06", "c"),
                                          ("it's", "d")]
    nightly.load_day(landed.where("session_id = 'a'"), "2026-03-06", "nightly_test")
    assert stored(nightly.ACTIONS) == good[:2]
    for day in ("2026-03-05", "2026-03-06"):
        nightly.report_week(spark, day, "nightly_test")
    assert [(str(r.report_date), r.place, r.category_id)
            for r in spark.table(f"nightly_test.{nightly.WEEKLY}").collect()] == [("2026-03-05", 1, "1")]


def test_a_day_loaded_again_renews_the_reports_it_is_part_of(spark):
    days = [f"2026-03-{d:02d}" for d in (1, 3, 7, 8)]
    landed = _raw_actions(spark, [(day, f"{day} 10:00:00", "s", 1) for day in days])
    catalog.create_database(spark, "renewed_test", run_dir(spark, "renewed-test"))
    nightly.create_tables(spark, "renewed_test")
    for day in days:
        nightly.load_day(landed, day, "renewed_test")
        nightly.report_week(spark, day, "renewed_test")

    def clicks():
        return {str(r.report_date): r.click_count
                for r in spark.table(f"renewed_test.{nightly.WEEKLY}").collect()}

    assert clicks() == dict(zip(days, (1, 2, 3, 3)))
    nightly.reload_day(landed.union(landed), days[0], "renewed_test")
    assert clicks() == dict(zip(days, (2, 3, 4, 3)))


def test_one_landing_day_is_spread_over_files(spark):
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    log = _raw_actions(spark, [("2026-03-05", "2026-03-05 10:00:00", str(n), 1)
                               for n in range(5000)]).coalesce(1)
    spark.conf.set(merge, "false")  # a log as small as this one would get one file
    try:
        landed = nightly.deal_out(log, run_dir(spark, "landed-test"))
    finally:
        spark.conf.set(merge, before)
    assert landed.select(F.input_file_name()).distinct().count() > 1
    assert {r.landed for r in landed.select("landed").distinct().collect()} == {"2026-03-05"}
    assert sorted(int(r.session_id) for r in landed.collect()) == list(range(5000))
