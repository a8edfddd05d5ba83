"""Ad-click records: parsing, daily counters and the blacklist rules.

A topic record's ``value`` is ``epoch_ms,area,city_name,user_id,ad_id``. It
is accepted when, split on commas, it has at least five fields, the first is
one or more decimal digits and the fifth is not empty; later fields are
ignored and nothing is trimmed. A time that no timestamp can hold leaves
``click_time`` and ``day`` null. Every other record is a reject, so accepted
and rejected records together are the whole topic, each once. All functions
are plain projections, filters and aggregates, so they run unchanged on a
batch table and on a streaming DataFrame.

Blacklist rules: each batch of clicks is first filtered by the blacklist as
it stood when the batch began; the survivors add to a counter per (user, day,
ad); a user whose counter reaches the threshold is blocked for every day and
ad, for good. The batch that crosses the threshold is admitted whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions import composite_key, epoch_ms_to_day, epoch_ms_to_timestamp, hour_index

BLOCK_THRESHOLD = 100
# An accepted value: digits, three more fields of any text, and a non-empty
# fifth field ending the value or followed by a comma. One anchored pattern
# decides acceptance in a single pass over the text; ``[^,]`` never crosses a
# field, so matching is linear.
ACCEPT_PATTERN = r"^[0-9]++,[^,]*,[^,]*,[^,]*,[^,]+(,|\z)"
# A value whose first field is an epoch in milliseconds.
EPOCH_PATTERN = r"^[0-9]++(,|\z)"
# The last millisecond that a timestamp, counted in microseconds, can hold.
LAST_EPOCH_MS = 9_223_372_036_854_775
CLICK_COLUMNS = ["partition", "offset", "click_time", "day", "area", "city_name",
                 "user_id", "ad_id"]
COUNTER_KEY = ["user_id", "day", "ad_id"]
BEFORE_ALL = -1  # less than any batch id


def _fields() -> Column:
    return F.split(F.col("value"), ",", -1)


def is_well_formed() -> Column:
    """True for an accepted record, false for a reject (never null)."""
    return F.coalesce(F.col("value").rlike(ACCEPT_PATTERN), F.lit(False))


def _has_epoch() -> Column:
    return F.coalesce(F.col("value").rlike(EPOCH_PATTERN), F.lit(False))


def _click_fields(ms: Column) -> list[Column]:
    parts = _fields()
    return [
        epoch_ms_to_timestamp(ms).alias("click_time"),
        epoch_ms_to_day(ms).alias("day"),
        F.get(parts, 1).alias("area"),
        F.get(parts, 2).alias("city_name"),
        F.get(parts, 3).alias("user_id"),
        F.get(parts, 4).alias("ad_id"),
    ]


def _epoch_ms() -> Column:
    ms = F.get(_fields(), 0).try_cast("bigint")
    return F.when(ms <= LAST_EPOCH_MS, ms)


def parse_ad_records(records: DataFrame) -> DataFrame:
    """Records with the parsed click fields and an ``accepted`` flag.

    The click fields are meaningful only where ``accepted`` holds.
    """
    ok = is_well_formed()
    return records.select("*", ok.alias("accepted"), *_click_fields(F.when(ok, _epoch_ms())))


def parse_ad_clicks(records: DataFrame) -> DataFrame:
    """Accepted records as typed clicks, one row per record, repeats included."""
    return (records.where(is_well_formed())
            .select("partition", "offset", *_click_fields(_epoch_ms())))


def ad_click_rejects(records: DataFrame) -> DataFrame:
    """Records that are not well formed, with ``partition``, ``offset``, ``value``."""
    return records.where(~is_well_formed()).select("partition", "offset", "value")


def epoch_to_day(records: DataFrame) -> DataFrame:
    """Click time and its UTC day for every record whose first field is an epoch."""
    ms = _epoch_ms()
    return (records.where(_has_epoch())
            .select("partition", "offset", epoch_ms_to_timestamp(ms).alias("click_time"),
                    epoch_ms_to_day(ms).alias("day")))


def daily_ad_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (user, day, ad), repeated deliveries counted each time."""
    return clicks.groupBy(*COUNTER_KEY).agg(F.count(F.lit(1)).alias("click_count"))


def blacklist_promotion(clicks: DataFrame, threshold: int = BLOCK_THRESHOLD) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad on one day.

    Because a block only ever follows a full batch, who gets blocked does not
    depend on batch boundaries, so this one aggregate gives the final list.
    """
    return (daily_ad_click_counts(clicks)
            .where(F.col("click_count") >= F.lit(threshold))
            .select("user_id").distinct())


def billable_ad_clicks(records: DataFrame, blocked: DataFrame,
                       threshold: int = BLOCK_THRESHOLD) -> DataFrame:
    """Per day and ad the clicks delivered, the different ones, and the billable ones.

    Records with the same value are one click delivered several times. No click
    of a user on ``blocked``, or with ``threshold`` deliveries for one ad on one
    day, is billable, whenever it happened.
    """
    once = records.groupBy("value").agg(F.count("*").alias("deliveries"))
    counters = (parse_ad_records(once).where("accepted").groupBy(*COUNTER_KEY)
                .agg(F.sum("deliveries").alias("deliveries"), F.count("*").alias("clicks")))
    barred = (counters.where(F.col("deliveries") >= threshold).select("user_id")
              .union(blocked.select("user_id")).distinct().withColumn("barred", F.lit(True)))
    return (counters.join(barred, "user_id", "left").groupBy("day", "ad_id")
            .agg(F.sum("deliveries").alias("deliveries"), F.sum("clicks").alias("clicks"),
                 F.sum(F.when(F.col("barred"), 0).otherwise(F.col("clicks")))
                 .alias("billable_clicks")))


def daily_area_city_ad_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, area, city name, ad); text compared exactly."""
    return (clicks.groupBy("day", "area", "city_name", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def composite_keys(clicks: DataFrame) -> DataFrame:
    """Each click's counter key ``user:day:ad`` and regional key ``day:area:city:ad``."""
    day = F.date_format("day", "yyyy-MM-dd")
    return clicks.select(
        "partition", "offset",
        composite_key("user_id", day, "ad_id").alias("user_day_ad"),
        composite_key(day, "area", "city_name", "ad_id").alias("day_area_city_ad"))


def anti_join_blacklist(clicks: DataFrame, blocked: DataFrame) -> DataFrame:
    """Clicks of users not on ``blocked`` (exact text match on ``user_id``)."""
    return clicks.join(blocked.select("user_id"), "user_id", "left_anti").select(*clicks.columns)


def with_hourly_batches(records: DataFrame) -> DataFrame:
    """Records with ``batch_id``: the UTC hour of the broker ``timestamp``."""
    return records.withColumn("batch_id", hour_index("timestamp"))


def batch_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (user, day, ad) and ``batch_id``, as ``batch_clicks``."""
    return (clicks.groupBy(*COUNTER_KEY, "batch_id")
            .agg(F.count(F.lit(1)).alias("batch_clicks")))


def replay_batches(counts: DataFrame, threshold: int = BLOCK_THRESHOLD,
                   listed: DataFrame | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """The blacklist job over :func:`batch_counts`, in closed form.

    Until a user is blocked every click of theirs is admitted, so their counters
    equal plain running totals; the user is blocked after the first batch ``B``
    in which a running total reaches the threshold, and exactly the batches up
    to ``B`` are admitted. There is no loop over batches.

    ``listed`` (``user_id``, ``from_batch``) names users whose clicks are
    withheld from a batch on for other reasons, and ``earlier`` the counters
    (``admitted``, ``withheld``) of batches before these, which the totals start
    from. Returns, per batch and counter that it touched, both totals after it,
    ``batch_admitted`` (the clicks the batch itself admitted) and the user's
    ``blocked_batch`` ``B`` (null if these batches don't block the user).

    Rows meet in a task by user, day and ad only. What blocks a user is reduced
    to one row per user and joined back, so a heavy user is spread over tasks.
    """
    rows = counts.withColumn("open", F.col("batch_clicks"))
    if listed is not None:
        barred = listed.groupBy("user_id").agg(F.min("from_batch").alias("from_batch"))
        rows = (counts.join(barred, "user_id", "left").withColumn("open", F.when(
            F.col("from_batch") <= F.col("batch_id"), 0).otherwise(F.col("batch_clicks"))))
    rows = rows.select(*COUNTER_KEY, "batch_id", "batch_clicks", "open")
    if earlier is not None:
        rows = rows.union(earlier.select(*COUNTER_KEY, F.lit(BEFORE_ALL).alias("batch_id"),
                                         F.col("admitted") + F.col("withheld"), "admitted"))
    in_key = (Window.partitionBy(*COUNTER_KEY).orderBy("batch_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = (rows.withColumn("open_total", F.sum("open").over(in_key))
               .withColumn("total", F.sum("batch_clicks").over(in_key)))
    blocked = (running.where((F.col("batch_id") > BEFORE_ALL) & (F.col("open") > 0)
                             & (F.col("open_total") >= threshold))
               .groupBy("user_id").agg(F.min("batch_id").alias("blocked_batch")))
    let_in = F.col("blocked_batch").isNull() | (F.col("batch_id") <= F.col("blocked_batch"))
    admitted = F.coalesce(F.max(F.when(let_in, F.col("open_total"))).over(in_key), F.lit(0))
    return (running.join(blocked, "user_id", "left").withColumn("admitted", admitted)
            .where(F.col("batch_id") > BEFORE_ALL)
            .select("batch_id", *COUNTER_KEY, "admitted",
                    (F.col("total") - F.col("admitted")).alias("withheld"),
                    F.when(let_in, F.col("open")).otherwise(0).alias("batch_admitted"),
                    "blocked_batch"))


def replay_counters(counts: DataFrame, blocked: DataFrame, threshold: int = BLOCK_THRESHOLD,
                    earlier: DataFrame | None = None) -> DataFrame:
    """The counters that each batch changed, with their totals after it.

    ``counts`` are :func:`batch_counts`. Users on ``blocked`` are dropped from
    the start, and ``earlier`` counters (``click_count``) are what the totals
    start from. Columns: ``batch_id``, ``user_id``, ``day``, ``ad_id``,
    ``click_count``, ``blocked_batch``.
    """
    users = blocked.select("user_id")
    if earlier is not None:
        earlier = earlier.join(users, "user_id", "left_anti").select(
            *COUNTER_KEY, F.col("click_count").alias("admitted"), F.lit(0).alias("withheld"))
    changed = replay_batches(counts.join(users, "user_id", "left_anti"), threshold, None, earlier)
    return changed.where("batch_admitted > 0").select(
        "batch_id", *COUNTER_KEY, F.col("admitted").alias("click_count"), "blocked_batch")


def blocked_after(changed: DataFrame) -> DataFrame:
    """Per newly blocked user the batch after which they are blocked."""
    return (changed.where(F.col("blocked_batch").isNotNull())
            .select("user_id", "blocked_batch").distinct())


def admitted_clicks(clicks: DataFrame, blocked: DataFrame,
                    threshold: int = BLOCK_THRESHOLD) -> DataFrame:
    """The clicks the blacklist job lets through, for batched ``clicks``.

    The list of newly blocked users is derived, so its size is only known at
    run time; AQE turns the join into a broadcast once it is measured small.
    """
    blocked_at = blocked_after(replay_counters(batch_counts(clicks), blocked, threshold))
    live = anti_join_blacklist(clicks, blocked)
    return (live.join(blocked_at, "user_id", "left")
            .where(F.col("blocked_batch").isNull()
                   | (F.col("batch_id") <= F.col("blocked_batch")))
            .select(*live.columns))


def first_batch_from(listed_at: str | Column) -> Column:
    """The first hourly batch that begins at or after a time."""
    return hour_index(F.col(listed_at) - F.expr("INTERVAL 1 MICROSECOND")) + 1


def latest_counters(changed: DataFrame) -> DataFrame:
    """Counter table after the last batch from per-batch changed counters."""
    return (changed.groupBy(*COUNTER_KEY)
            .agg(F.max_by("click_count", "batch_id").alias("click_count")))
