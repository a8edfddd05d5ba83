"""The blacklist rules: closed form, streaming job and a sequential model agree.

The model walks batches one by one exactly as the rules read: filter the
batch by the blacklist as it stood when the batch began, count the
survivors, then block every user with a counter at the threshold.
"""

import datetime as dt
import os
import random
import re
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from shoptrail.operators import ads
from shoptrail.plans.ads import replay_range
from shoptrail.schema import AD_RECORD_SCHEMA
from shoptrail.sources import state_tables as st
from shoptrail.sources.ad_topic import ad_record_stream
from shoptrail.streaming import AVAILABLE_NOW
from shoptrail.streaming.blacklist import process_batch, start_blacklist_job
from tests.compare import plan_text

THRESHOLD = 3
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _records(seed=7, n=160, hours=6, hot=0.0):
    """Made-up topic records: a few users, days and ads, some malformed.

    ``hot`` is the share of clicks that go to one user, ``u0``.
    """
    rnd = random.Random(seed)
    rows = []
    for offset in range(n):
        hour = rnd.randrange(hours)
        ts = START + dt.timedelta(hours=hour, seconds=rnd.randrange(3600))
        day_ms = int((START + dt.timedelta(days=rnd.randrange(2))).timestamp() * 1000)
        user = "u0" if rnd.random() < hot else f"u{rnd.randrange(5)}"
        ad = str(rnd.randrange(3))
        value = f"{day_ms + rnd.randrange(1000)},East,Anan,{user},{ad}"
        if rnd.random() < 0.05:
            value = value.rsplit(",", 1)[0] + ","
        rows.append(("ads_log", 0, offset, ts, value))
    return rows


def _model(rows, blocked, threshold=THRESHOLD):
    blacklist = set(blocked)
    counters = defaultdict(int)
    admitted = []
    by_hour = defaultdict(list)
    for r in rows:
        by_hour[int(r[3].timestamp()) // 3600].append(r)
    for hour in sorted(by_hour):
        snapshot = set(blacklist)
        for _, part, offset, _, value in by_hour[hour]:
            f = value.split(",")
            if len(f) < 5 or not f[0].isdigit() or f[4] == "":
                continue
            day = dt.datetime.fromtimestamp(int(f[0]) / 1000, dt.timezone.utc).date()
            if f[3] in snapshot:
                continue
            admitted.append((part, offset))
            counters[(f[3], day, f[4])] += 1
        blacklist |= {u for (u, _, _), n in counters.items() if n >= threshold}
    return set(admitted), dict(counters), blacklist


def _spark_records(spark, rows):
    return spark.createDataFrame(rows, AD_RECORD_SCHEMA)


def _batched_clicks(recs):
    return (ads.parse_ad_records(ads.with_hourly_batches(recs)).where("accepted")
            .select(*ads.CLICK_COLUMNS, "batch_id"))


def test_closed_form_matches_sequential_model(spark):
    for seed, hot in [(0, 0.0), (1, 0.0), (2, 0.0), (3, 0.0), (4, 0.35), (5, 0.6)]:
        rows = _records(seed, hot=hot)
        blocked = ["u4"]
        admitted, counters, blacklist = _model(rows, blocked)
        recs = _spark_records(spark, rows)
        bl = spark.createDataFrame([(u,) for u in blocked], "user_id string")
        got = ads.admitted_clicks(_batched_clicks(recs), bl, THRESHOLD)
        assert {(r.partition, r.offset) for r in got.collect()} == admitted
        changed = ads.replay_counters(ads.batch_counts(_batched_clicks(recs)), bl, THRESHOLD)
        latest = {(r.user_id, r.day, r.ad_id): r.click_count
                  for r in ads.latest_counters(changed).collect()}
        assert latest == counters
        newly = {r.user_id for r in ads.blocked_after(changed).collect()}
        assert newly | set(blocked) == blacklist
        # Who is blocked never depends on the batches.
        promoted = {r.user_id for r in ads.blacklist_promotion(ads.parse_ad_clicks(recs),
                                                              THRESHOLD).collect()}
        assert promoted | set(blocked) == blacklist


def test_replay_in_ranges_continues_from_the_published_tables(spark):
    rows = _records(4, hot=0.35)
    _, counters, blacklist = _model(rows, ["u4"])
    root = tempfile.mkdtemp(prefix="range-test-")
    st.create_state_tables(spark, root)
    st.write_blacklist(spark.createDataFrame([("u4",)], "user_id string"), root, st.START_BATCH,
                       batch_id=st.START_BATCH)
    counts = ads.batch_counts(_batched_clicks(_spark_records(spark, rows)))
    first = int(START.timestamp()) // 3600
    for write_id in (0, 1, 2, 2):   # the last range runs twice
        start = first + 2 * write_id
        replay_range(counts, root, start, start + 1 if write_id < 2 else start + 99, write_id,
                     THRESHOLD)
    assert {(r.user_id, r.day, r.ad_id): r.click_count
            for r in st.read_counters(spark, root).collect()} == counters
    assert {r.user_id for r in st.read_blacklist(spark, root).collect()} == blacklist


def _write_hour_files(folder, rows, hours):
    """One Parquet file per hour, with increasing modification times."""
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()),
                        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")),
                        ("value", pa.string())])
    for i, hour in enumerate(hours):
        part = [r for r in rows if int((r[3] - START).total_seconds()) // 3600 == hour]
        cols = list(zip(*part)) if part else [[]] * 5
        path = os.path.join(folder, f"hour-{hour:03d}.parquet")
        pq.write_table(pa.table([pa.array(c, t) for c, t in zip(cols, schema.types)],
                                schema=schema), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_stream_matches_model_and_survives_restart(spark):
    rows = _records(11)
    blocked = ["u4"]
    admitted, counters, blacklist = _model(rows, blocked)
    work = tempfile.mkdtemp(prefix="blacklist-test-")
    source, root = os.path.join(work, "topic"), os.path.join(work, "state")
    os.makedirs(source)
    bl = spark.createDataFrame([(u,) for u in blocked], "user_id string")

    def run():
        stream = ad_record_stream(spark, folder=source, max_files_per_trigger=1)
        q = start_blacklist_job(spark, stream, bl, root, os.path.join(work, "ck"), THRESHOLD,
                                trigger=AVAILABLE_NOW)
        q.awaitTermination()

    _write_hour_files(source, rows, [0, 1, 2])
    run()
    _write_hour_files(source, rows, [3, 4, 5])
    run()   # resumes from the checkpoint: hours 0-2 are not read again
    got = {(r.user_id, r.day, r.ad_id): r.click_count
           for r in st.read_counters(spark, root).collect()}
    assert got == counters
    assert {r.user_id for r in st.read_blacklist(spark, root).collect()} == blacklist


def test_processing_a_batch_twice_leaves_the_same_tables(spark):
    root = tempfile.mkdtemp(prefix="state-test-")
    st.create_state_tables(spark, root)
    process = process_batch(root, THRESHOLD)
    first, second = (_spark_records(spark, _records(seed)) for seed in (1, 2))
    process(first, 0)
    process(second, 1)
    tables = [sorted(map(tuple, read(spark, root).collect()))
              for read in (st.read_counters, st.read_blacklist)]
    process(second, 1)
    assert tables == [sorted(map(tuple, read(spark, root).collect()))
                      for read in (st.read_counters, st.read_blacklist)]


def test_replay_counters_never_ship_raw_clicks_per_user(spark):
    recs = _spark_records(spark, _records(3))
    bl = spark.sql("SELECT 'u4' AS user_id")   # of known size, as a stored list is
    plan = plan_text(ads.replay_counters(ads.batch_counts(_batched_clicks(recs)), bl))
    assert "partial_count" in plan
    # No window gathers a user: they run by user, day and ad, and what blocks a
    # user is a minimum, aggregated before it is shuffled.
    windows = re.findall(r"windowspecdefinition\((.*?) ASC", plan)
    assert windows and all(re.match(r"user_id#\d+, day#\d+, ad_id#\d+, batch_id", w) for w in windows)
    assert "partial_min" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_a_batch_reads_only_the_days_of_its_clicks(spark):
    root = tempfile.mkdtemp(prefix="days-test-")
    st.create_state_tables(spark, root)
    day = "user_id string, day date, ad_id string, click_count long"
    counters = spark.createDataFrame([("u", dt.date(2026, 3, d), "1", d) for d in range(1, 9)]
                                     + [("u", None, "1", 9)], day)
    st.write_counters(counters, root, 0, batch_id=0)
    # A made-up damage of the other days' files shows that they are not opened.
    wanted = ["2026-03-02", "2026-03-05", None]
    for folder, _, names in os.walk(st.counters_path(root)):
        if not folder.endswith(("=2026-03-02", "=2026-03-05", "PARTITION__")):
            for name in names:
                if name.endswith(".parquet"):
                    with open(os.path.join(folder, name), "w") as damaged:
                        damaged.write("no table")
    for days in (wanted, wanted[:1], []):
        found = st.read_counters(spark, root, days=days).collect()
        assert sorted(str(r.day) for r in found) == sorted(map(str, days))


def test_live_job_runs_every_two_seconds_and_reads_outside_lists_afresh(spark):
    day = int(START.timestamp() * 1000)

    def hour(number, user, times, ms=day):
        at = START + dt.timedelta(hours=number)
        return [("ads_log", 0, 100 * number + i, at, f"{ms},E,A,{user},1") for i in range(times)]

    # Made-up clicks. The last time fits no timestamp and must not stop the job.
    work = tempfile.mkdtemp(prefix="live-test-")
    source, root, listed = (os.path.join(work, n) for n in ("topic", "state", "listed"))
    os.makedirs(source)
    spark.createDataFrame([], "user_id string").write.parquet(listed)
    rows = (hour(0, "u1", 3) + hour(0, "u2", 1) + hour(0, "u3", 2, "9" * 30)
            + hour(1, "u1", 1) + hour(1, "u2", 1) + hour(2, "u3", 1, "9" * 30))

    def start():
        return start_blacklist_job(
            spark, ad_record_stream(spark, folder=source, max_files_per_trigger=1),
            spark.createDataFrame([], "user_id string"), root, os.path.join(work, "ck"), THRESHOLD,
            listed=lambda: spark.read.schema("user_id string").parquet(listed))

    query = start()
    _write_hour_files(source, rows, [0])
    query.processAllAvailable()
    spark.createDataFrame([("u2",)], "user_id string").write.mode("append").parquet(listed)
    _write_hour_files(source, rows, [0, 1])
    query.processAllAvailable()
    query.stop()
    _write_hour_files(source, rows, [0, 1, 2])
    query = start()
    query.processAllAvailable()
    query.stop()
    got = {(r.user_id, str(r.day)): r.click_count for r in st.read_counters(spark, root).collect()}
    assert got == {("u1", "2026-03-01"): 3, ("u2", "2026-03-01"): 1, ("u3", "None"): 3}
    assert {r.user_id for r in st.read_blacklist(spark, root).collect()} == {"u1", "u3"}


def test_digits_of_any_number_are_a_time(spark):
    # Made-up records: leading zeros, 16 digits, the last time a timestamp holds, 30 digits.
    times = ["00000001553126399999", "1553126399999000", "9223372036854775", "9223372036854776",
             "9" * 30, "0", "000", "1.5", "", "x1"]
    recs = _spark_records(spark, [("ads_log", 0, i, START, f"{t},a,b,u,9")
                                  for i, t in enumerate(times)])
    clicks = {r.offset: (r.at, r.day) for r in ads.parse_ad_clicks(recs).selectExpr(
        "offset", "unix_millis(click_time) AS at", "CAST(day AS string) AS day").collect()}
    assert clicks == {0: (1553126399999, "2019-03-20"), 1: (1553126399999000, "+51186-08-13"),
                      2: (9223372036854775, "+294247-01-10"), 3: (None, None), 4: (None, None),
                      5: (0, "1970-01-01"), 6: (0, "1970-01-01")}
    assert [r.offset for r in ads.ad_click_rejects(recs).orderBy("offset").collect()] == [7, 8, 9]
    assert {r.offset for r in ads.epoch_to_day(recs).select("offset").collect()} == set(clicks)
