"""Keying, decoding and counting page views.

Two shapes of data: raw events (``seq, user_id, page, ts_ms``) and the stored
keyed table (``row_key, user_id, page``), whose event time exists only inside
the row key. A stored row is one view; its cells do not matter for counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions import rowkeys as rk

BAD_KEY_POLICIES = ("count", "drop")


def with_row_key(df: DataFrame, user_col: str = "user_id", ts_ms_col: str = "ts_ms") -> DataFrame:
    """``df`` with the 24-byte ``row_key`` of each row appended (NULL when the
    user or the time is NULL). Re-sent events of one user and time get equal
    keys."""
    return df.withColumn("row_key", rk.page_view_key(F.col(user_col), F.col(ts_ms_col)))


def key_page_views(events: DataFrame) -> DataFrame:
    """``seq, user_id, page, ts_ms, row_key`` for every event."""
    return with_row_key(events.select("seq", "user_id", "page", "ts_ms"))


def keyable(events: DataFrame) -> DataFrame:
    """Events that can be keyed: user id and time both present."""
    return events.where(F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull())


def unkeyable(events: DataFrame) -> DataFrame:
    """Events without a user id or a time, which get no key."""
    return events.where(F.col("user_id").isNull() | F.col("ts_ms").isNull())


def with_key_time(df: DataFrame, key_col: str = "row_key") -> DataFrame:
    """``df`` with ``ts_ms`` recovered from its row key and ``key_ok``.

    A key shorter than 24 bytes, or holding an instant outside years 1-9999,
    gives ``ts_ms = -1`` and ``key_ok = false``; bytes after the 24th are
    ignored.
    """
    key = F.col(key_col)
    return df.withColumn("ts_ms", rk.key_time(key)).withColumn("key_ok", rk.key_ok(key))


def decode_page_views(rows: DataFrame) -> DataFrame:
    """``row_key, user_id, page, ts_ms, key_ok`` for every stored row."""
    return with_key_time(rows.select("row_key", "user_id", "page"))


def page_views_by_hour(rows: DataFrame, tz: str = "UTC", on_bad_key: str = "count") -> DataFrame:
    """``hour_of_day, view_count``: stored views per local hour of day.

    The time comes from the row key. With ``on_bad_key="count"`` an
    undecodable key counts at time -1 (hour 23 in UTC); ``"drop"`` leaves it
    out. All dates fold into hours 0-23 and empty hours are absent. The plan
    is scan, projection, partial count, one exchange of at most 24 rows per
    partition and a final count.
    """
    if on_bad_key not in BAD_KEY_POLICIES:
        raise ValueError(f"on_bad_key must be one of {BAD_KEY_POLICIES}, got {on_bad_key!r}")
    key = F.col("row_key")
    if on_bad_key == "drop":
        rows = rows.where(rk.key_ok(key))
    return rows.groupBy(rk.hour_of_day(rk.key_time(key), tz).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("view_count")
    )


def key_audit(rows: DataFrame) -> DataFrame:
    """``row_key, key_length, reason`` for stored rows whose key cannot be
    decoded: ``short_key`` under 24 bytes, else ``time_out_of_range``."""
    key = F.col("row_key")
    return rows.select(
        "row_key", rk.key_length(key).cast("int").alias("key_length"), rk.key_fault(key).alias("reason")
    ).where(F.col("reason").isNotNull())


def hourly_views_from_events(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """``hour_of_day, view_count`` from raw events: each distinct row key is
    one view, however often it was re-sent.

    The hour is a function of the key, so ``(row_key, hour)`` pairs are made
    distinct (pre-aggregated per partition, which absorbs repeats of a hot
    key) and then counted per hour.
    """
    keyed = keyable(events).select(
        rk.page_view_key(F.col("user_id"), F.col("ts_ms")).alias("row_key"),
        rk.hour_of_day(rk.view_time(F.col("ts_ms")), tz).alias("hour_of_day"),
    )
    return keyed.distinct().groupBy("hour_of_day").agg(F.count(F.lit(1)).alias("view_count"))


# HLL sketch size: 2^14 buckets, a relative standard error of about 0.8%.
USERS_SKETCH_LG_K = 14


def distinct_users_by_hour(rows: DataFrame, tz: str = "UTC", lg_k: int = USERS_SKETCH_LG_K) -> DataFrame:
    """``hour_of_day, approx_users``: HyperLogLog estimate of the distinct
    stored user ids per hour of the key's time (undecodable keys at -1).

    Sketches are fixed-size per hour and merge after the shuffle, so a hot
    user or hour costs no extra memory. Sketches pass over empty strings, so
    each id enters with a character before it.
    """
    key = F.col("row_key")
    return (
        rows.where(F.col("user_id").isNotNull())
        .groupBy(rk.hour_of_day(rk.key_time(key), tz).alias("hour_of_day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "user_id"), lg_k)).cast("double").alias("approx_users"))
    )


# Bounds of the uniform draws of a generated view: month (1-12 after adding
# 1), day of month (1-27 after adding 1), hour, minute, second, millisecond.
GENERATED_FIELD_BOUNDS = (("month", 12), ("day", 27), ("hour", 24), ("minute", 60), ("second", 60), ("milli", 1000))


def _draw(seed: int, field: str, bound: int):
    """Repeatable uniform integer below ``bound`` for row ``id``: the first 8
    hex digits of md5('<seed>:<id>:<field>') modulo the bound. Unlike
    ``rand``, it does not depend on how rows are partitioned."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(field))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(bound))


def generate_page_views(
    spark: SparkSession,
    n: int,
    users: int = 100,
    pages: int = 100,
    year: int = 2014,
    seed: int = 42,
    tz: str = "UTC",
    num_partitions: int | None = None,
) -> DataFrame:
    """``seq, row_key, user_id, page, ts_ms`` for ``n`` synthetic views.

    Row ``i`` is viewed by ``User {i % users}`` on ``/page/{i % pages}`` at a
    time in ``year`` (day of month 1-27) drawn from ``seed``. Rows come from
    ``spark.range``, so generation is spread over all executors and the
    result does not depend on the partition count.
    """
    ids = spark.range(0, n, numPartitions=num_partitions)
    d = {name: _draw(seed, name, bound) for name, bound in GENERATED_FIELD_BOUNDS}
    instant = F.make_timestamp(
        F.lit(year), d["month"] + 1, d["day"] + 1, d["hour"], d["minute"], d["second"].cast("decimal(16,6)"), F.lit(tz)
    )
    views = ids.select(
        F.col("id").alias("seq"),
        F.concat(F.lit("User "), F.pmod(F.col("id"), F.lit(users)).cast("string")).alias("user_id"),
        F.concat(F.lit("/page/"), F.pmod(F.col("id"), F.lit(pages)).cast("string")).alias("page"),
        (F.unix_millis(instant) + d["milli"]).alias("ts_ms"),
    )
    return views.select(
        "seq", rk.page_view_key(F.col("user_id"), F.col("ts_ms")).alias("row_key"), "user_id", "page", "ts_ms"
    )


def resent_events(events: DataFrame) -> DataFrame:
    """Keys that more than one keyable event carries, for auditing re-sends.

    ``row_key, user_id, ts_ms, events, pages, first_seq, last_seq,
    resend_lag_ms``: how many events share the key, how many distinct
    non-NULL pages they name (more than one means a re-send changed the
    page), the first and last arrival sequence numbers, and the time between
    the first and the last arrival. Every aggregate has a partial phase
    (the distinct page count is planned as two aggregation levels), so a key
    re-sent in a large share of all rows does not load one task.
    """
    keyed = with_row_key(keyable(events))
    return (
        keyed.groupBy("row_key")
        .agg(
            F.any_value("user_id").alias("user_id"),
            F.any_value("ts_ms").alias("ts_ms"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("page").alias("pages"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            (F.max("received_ms") - F.min("received_ms")).alias("resend_lag_ms"),
        )
        .where(F.col("events") > 1)
    )


def repair_users(rows: DataFrame, known_ids: DataFrame) -> DataFrame:
    """The stored ``rows`` with missing user ids restored, and ``restored``.

    A missing ``user_id`` becomes the one of ``known_ids`` (column ``user_id``)
    whose MD5 starts the row key, if the key is complete. Ids that are there
    stay, fitting or not. Only rows without an id are joined.
    """
    known = known_ids.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    known = known.select(F.col("user_id").alias("known_id"), rk.md5_digest(F.col("user_id")).alias("digest"))
    open_rows = F.col("user_id").isNull() & (rk.key_length(F.col("row_key")) >= rk.KEY_LENGTH)
    missing = rows.where(open_rows).withColumn("digest", F.substring("row_key", 1, rk.DIGEST_LENGTH))
    found = missing.join(known, "digest", "left").select(
        "row_key", F.col("known_id").alias("user_id"), "page", F.col("known_id").isNotNull().alias("restored")
    )
    return rows.where(~open_rows).select("row_key", "user_id", "page", F.lit(False).alias("restored")).union(found)


# A longer pause between two views of a user starts a new visit.
VISIT_GAP_MS = 30 * 60 * 1000


def visits(rows: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Each user's stored views split into visits: ``user_hash, start_ms,
    end_ms, view_count, page_count``.

    The user and the time come from the row key; rows with an undecodable key
    are left out. A view more than ``gap_ms`` after the one before it starts a
    new visit. ``page_count`` counts distinct non-NULL pages.

    Views in one slot of ``gap_ms`` on the clock always share a visit, so they
    are collapsed first. Only slots are put in order per user, and their number
    depends on the time a user is active, not on how many views there are.
    """
    key, slot, visit = F.col("row_key"), ["user_hash", "slot"], ["user_hash", "start_ms"]
    time = rk.key_time(key)
    views = rows.where(rk.key_ok(key)).select(
        F.substring(key, 1, rk.DIGEST_LENGTH).alias("user_hash"), time.alias("ts_ms"), (time - F.pmod(time, F.lit(gap_ms))).alias("slot"), "page"
    )
    slots = views.groupBy(*slot).agg(F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))
    in_order = Window.partitionBy("user_hash").orderBy("slot")
    previous = F.lag("last_ms").over(in_order)
    opens = previous.isNull() | (F.col("first_ms") - previous > gap_ms)
    starts = slots.withColumn("opened_ms", F.when(opens, F.col("first_ms"))).select(
        *slot, F.last("opened_ms", ignorenulls=True).over(in_order).alias("start_ms")
    )
    pages = views.groupBy(*slot, "page").agg(F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("views"))
    visit_pages = pages.join(starts, slot).groupBy(*visit, "page").agg(F.max("end_ms").alias("end_ms"), F.sum("views").alias("views"))
    return visit_pages.groupBy(*visit).agg(
        F.max("end_ms").alias("end_ms"), F.sum("views").alias("view_count"), F.count("page").alias("page_count")
    )
