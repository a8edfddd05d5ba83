"""The live blacklist job against a model that walks the hours one by one."""

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict

from shoptrail.sources.ad_topic import ad_record_stream
from shoptrail.streaming import AVAILABLE_NOW, live_blacklist
from tests.test_blacklist import START, THRESHOLD, _records, _write_hour_files


def _model(rows, listed):
    """Counters and the blacklist after each hour."""
    blocked, counters, states = set(), defaultdict(lambda: [0, 0]), {}
    for hour in sorted({int(r[3].timestamp()) // 3600 for r in rows}):
        begins = dt.datetime.fromtimestamp(hour * 3600, dt.timezone.utc)
        barred = blocked | {user for user, at in listed if at is None or at <= begins}
        for _, _, _, at, value in rows:
            f = value.split(",")
            if int(at.timestamp()) // 3600 == hour and len(f) >= 5 and f[4]:
                day = dt.datetime.fromtimestamp(int(f[0]) / 1000, dt.timezone.utc).date()
                counters[f[3], day, f[4]][f[3] in barred] += 1
        blocked |= {user for (user, _, _), (n, _) in counters.items() if n >= THRESHOLD}
        states[hour] = {key: tuple(n) for key, n in counters.items()}, blocked.copy()
    return states


def test_hours_are_judged_one_by_one_however_they_arrive(spark):
    rnd = random.Random(2)
    for seed, files in ((3, 1), (4, 3), (5, 10)):
        rows = _records(seed, hot=0.3)
        listed = [("u4", None), *((f"u{rnd.randrange(4)}", START + dt.timedelta(minutes=minutes))
                                  for minutes in (60, 150, 181))]
        outside = spark.createDataFrame(listed, "user_id string, listed_at timestamp")
        work = tempfile.mkdtemp(prefix="live-blacklist-test-")
        source, root = os.path.join(work, "topic"), os.path.join(work, "state")
        os.makedirs(source)
        for hours in ([0, 1, 2], [3, 4, 5]):   # the second start resumes from the checkpoint
            _write_hour_files(source, rows, hours)
            live_blacklist.start_live_blacklist_job(
                spark, ad_record_stream(spark, folder=source, max_files_per_trigger=files),
                lambda: outside, root, os.path.join(work, "ck"), THRESHOLD,
                trigger=AVAILABLE_NOW).awaitTermination()
        for hour, (counters, blocked) in _model(rows, listed).items():
            got = {(r.user_id, r.day, r.ad_id): (r.admitted, r.withheld)
                   for r in live_blacklist.read_counters(spark, root, hour).collect()}
            assert got == counters
            due = {user for user, at in listed if at is None
                   or at <= dt.datetime.fromtimestamp((hour + 1) * 3600, dt.timezone.utc)}
            assert {r.user_id for r in live_blacklist.read_blacklist(spark, root, hour + 1)
                    .collect()} == blocked | due


def test_an_hour_in_two_parts_and_a_batch_run_twice(spark):
    rows = _records(6, hot=0.4)
    work = tempfile.mkdtemp(prefix="parts-test-")
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, "
                                          "timestamp timestamp, value string")
    hour = (records["timestamp"].cast("long") - int(START.timestamp())) / 3600
    parts = [records.where(hour < 2.5), records.where((hour >= 2.5) & (hour < 3.2)),
             records.where(hour >= 3.2)]
    from shoptrail.sources.batch_tables import create_table
    from shoptrail.sources.state_tables import blacklist_path, counters_path
    create_table(spark, counters_path(work), live_blacklist.COUNTER_SCHEMA)
    create_table(spark, blacklist_path(work), live_blacklist.BLACKLIST_SCHEMA)
    none = spark.createDataFrame([], "user_id string, listed_at timestamp")
    process = live_blacklist.process_batch(work, lambda: none, THRESHOLD)
    for number in (0, 1, 1, 2, 2):
        process(parts[number], number)
    counters, blocked = list(_model(rows, []).values())[-1]
    assert {(r.user_id, r.day, r.ad_id): (r.admitted, r.withheld)
            for r in live_blacklist.read_counters(spark, work).collect()} == counters
    assert {r.user_id for r in live_blacklist.read_blacklist(spark, work).collect()} == blocked
