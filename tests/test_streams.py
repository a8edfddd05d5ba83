"""Ingest and counter streams: restarts lose and repeat nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from shoptrail.operators import ads
from shoptrail.plans import ads as ads_plans
from shoptrail.plans import streams
from shoptrail.sources import batch_tables as bt
from shoptrail.sources import state_tables as st
from shoptrail.sources.ad_topic import ad_record_stream
from shoptrail.streaming import AVAILABLE_NOW
from shoptrail.streaming.blacklist import process_batch
from shoptrail.streaming.counts import start_daily_counts_job
from shoptrail.streaming.ingest import CLICK_SCHEMA, read_ingested, read_quarantine, start_ingest_job
from shoptrail.streaming.trend import read_trend, start_trend_job
from tests.compare import plan_text, rows_of_spark
from tests.test_blacklist import START, _records, _spark_records, _write_hour_files


def _folders(prefix):
    work = tempfile.mkdtemp(prefix=prefix)
    source = os.path.join(work, "topic")
    os.makedirs(source)
    return work, source


def test_ingest_equals_batch_parse_across_restarts(spark):
    rows = _records(5)
    work, source = _folders("ingest-test-")
    clicks, rejects, ck = (os.path.join(work, n) for n in ("clicks", "rejects", "ck"))

    def run():
        stream = ad_record_stream(spark, folder=source, max_files_per_trigger=2)
        start_ingest_job(stream, clicks, rejects, ck, trigger=AVAILABLE_NOW).awaitTermination()

    _write_hour_files(source, rows, [0, 1, 2])
    run()
    run()   # nothing new: no batch, nothing repeated
    _write_hour_files(source, rows, [3, 4, 5])
    run()
    recs = _spark_records(spark, rows)
    assert rows_of_spark(read_ingested(spark, clicks)) == rows_of_spark(ads.parse_ad_clicks(recs))
    assert rows_of_spark(read_quarantine(spark, rejects)) == rows_of_spark(ads.ad_click_rejects(recs))


def test_running_counts_equal_batch_counts_across_restarts(spark):
    rows = _records(9)
    work, source = _folders("counts-test-")
    root = os.path.join(work, "state")
    st.create_state_tables(spark, root)

    def run():
        stream = ad_record_stream(spark, folder=source, max_files_per_trigger=1)
        start_daily_counts_job(stream, root, os.path.join(work, "ck"),
                               trigger=AVAILABLE_NOW).awaitTermination()

    _write_hour_files(source, rows, [0, 1])
    run()
    _write_hour_files(source, rows, [2, 3, 4, 5])
    run()
    want = ads.daily_ad_click_counts(ads.parse_ad_clicks(_spark_records(spark, rows)))
    assert rows_of_spark(st.read_counters(spark, root)) == rows_of_spark(want)
    # Each batch published only the counters it changed.
    assert spark.read.parquet(st.counters_path(root)).select("write_id").distinct().count() == 6


def test_trend_does_not_depend_on_batches_or_restarts(spark):
    rows = _records(11)
    work, source = _folders("trend-test-")

    def run(name, files):
        stream = ad_record_stream(spark, folder=source, max_files_per_trigger=files)
        start_trend_job(stream, os.path.join(work, name), os.path.join(work, f"{name}-ck"),
                        trigger=AVAILABLE_NOW).awaitTermination()
        return rows_of_spark(read_trend(spark, os.path.join(work, name)))

    _write_hour_files(source, rows, [0, 1, 3])
    run("parts", 1)
    _write_hour_files(source, rows, [2, 4, 5])
    assert run("parts", 2) == run("whole", 10) != {}


def test_trend_takes_every_time_that_a_timestamp_holds(spark):
    # Made-up records: the last possible time, one too late for a timestamp, and 1970.
    rows = [("ads_log", 0, i, START, f"{ms},a,b,u,9")
            for i, ms in enumerate(("9223372036854775", "9" * 30, "0", "3600000"))]
    work, source = _folders("late-trend-test-")
    _write_hour_files(source, rows, [0])
    path = os.path.join(work, "windows")
    start_trend_job(ad_record_stream(spark, folder=source), path, os.path.join(work, "ck"),
                    trigger=AVAILABLE_NOW).awaitTermination()
    found = {r.s: (r.click_count, r.previous_count) for r in read_trend(spark, path).selectExpr(
        "unix_seconds(window_start) AS s", "click_count", "previous_count").collect()}
    last = 9223372036854775 // 1000 // 600 * 600
    assert found == {**{s: (1, 0) for s in range(-3000, 601, 600)},
                     **{s: (1, 1) for s in range(600, 3601, 600)},
                     **{last - 600 * i: (1, 0) for i in range(6)}}


def test_merging_bounds_the_folders_and_survives_retries(spark, monkeypatch):
    monkeypatch.setattr(bt, "MERGE_EVERY", 2)
    rows = _records(7)
    recs, hours = _spark_records(spark, rows), []
    work, source = _folders("merge-test-")
    _write_hour_files(source, rows, range(6))
    for name in sorted(os.listdir(source)):
        hours.append(spark.read.schema(recs.schema).parquet(os.path.join(source, name)))
    root, clicks = os.path.join(work, "state"), os.path.join(work, "clicks")
    st.create_state_tables(spark, root)
    bt.create_table(spark, clicks, CLICK_SCHEMA)
    process = process_batch(root, threshold=3)
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5):   # two batches run again, just after a merge
        process(hours[batch_id], batch_id)
        bt.merge_appended(spark, clicks, CLICK_SCHEMA, batch_id)
        bt.write_batch(ads.parse_ad_clicks(hours[batch_id]), clicks, batch_id)
    assert (rows_of_spark(bt.read_appended(spark, clicks, CLICK_SCHEMA))
            == rows_of_spark(ads.parse_ad_clicks(recs)))
    for path in (st.counters_path(root), st.blacklist_path(root)):
        assert len([n for n in os.listdir(path) if n.startswith("write_id=")]) <= 4

    monkeypatch.setattr(bt, "MERGE_EVERY", 100)
    plain = os.path.join(work, "never-merged")
    st.create_state_tables(spark, plain)
    for batch_id, records in enumerate(hours):
        process_batch(plain, threshold=3)(records, batch_id)
    for read in (st.read_counters, st.read_blacklist):
        assert rows_of_spark(read(spark, root)) == rows_of_spark(read(spark, plain)) != {}


def test_stream_jobs_read_a_topic_stored_as_a_folder_or_empty(spark):
    work = tempfile.mkdtemp(prefix="folder-topic-test-")
    recs = _spark_records(spark, _records(4))
    users = spark.createDataFrame([("u4",)], "user_id string")
    for name, topic in (("parts", recs.repartition(3)), ("file", recs.coalesce(1)),
                        ("empty", recs.limit(0))):
        folder = os.path.join(work, name)
        users.write.parquet(f"{folder}/blocked_users.parquet")
        topic.write.parquet(f"{folder}/ads_log.parquet" if name != "file" else f"{folder}/made")
        if name == "file":
            made = os.path.join(folder, "made")
            (part,) = (f for f in os.listdir(made) if f.endswith(".parquet"))
            os.link(os.path.join(made, part), os.path.join(folder, "ads_log.parquet"))
        for stream, batch in ((streams.ad_click_ingest_stream, ads_plans.parse_ad_clicks),
                              (streams.daily_ad_click_counts_stream, ads_plans.daily_ad_click_counts)):
            assert rows_of_spark(stream(spark, folder)) == rows_of_spark(batch(spark, folder))
        assert streams.ad_stream_source(spark, folder).count() == topic.count()
        assert [r.user_id for r in streams.ad_blacklist_stream(spark, folder).collect()] == ["u4"]


def test_appended_rows_are_read_where_they_lie(spark):
    """All rows of a first turn share one home, yet no shuffle gathers them in one task."""
    path = os.path.join(tempfile.mkdtemp(prefix="appended-test-"), "rows")
    key = "spark.sql.autoBroadcastJoinThreshold"
    bt.create_table(spark, path, "n long")
    bt.write_batch(spark.range(1000).select(F.col("id").alias("n")), path, 0)
    saved = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        rows = bt.read_appended(spark, path, "n long")
        assert "SortMergeJoin" not in plan_text(rows)
        assert sorted(r.n for r in rows.collect()) == list(range(1000))
    finally:
        spark.conf.set(key, saved)
