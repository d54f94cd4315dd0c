"""Streaming jobs over page-view events as files arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions import rowkeys as rk
from tallyframe.operators import pageviews
from tallyframe.sources.keyed import write_keyed_table
from tallyframe.sources.tables import VIEW_EVENTS_SCHEMA
from tallyframe.streaming.common import (
    BATCH_COLUMN,
    batch_path,
    publish_batch,
    publisher,
    read_changes,
    read_file_stream,
    read_latest,
    session_for_state,
    start,
)

CELLS = ["user_id", "page"]


# Clocks of senders may run ahead of the receiver's by this much.
MAX_AHEAD_MS = 5 * 60 * 1000


def cell_changes(events: DataFrame) -> DataFrame:
    """Per row key of the keyable ``events``: each cell's latest non-NULL
    value and the ``seq`` that wrote it (``<cell>_seq``)."""
    keyed = pageviews.key_page_views(pageviews.keyable(events))
    aggs = []
    for c in CELLS:
        written = F.when(F.col(c).isNotNull(), F.col("seq"))
        aggs += [F.max_by(F.col(c), written).alias(c), F.max(written).alias(f"{c}_seq")]
    return keyed.groupBy("row_key").agg(*aggs)


def start_page_view_ingest(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    rejected_output: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Load arriving events into the keyed page-view table.

    Each micro-batch collapses its events per key (latest non-NULL value per
    cell, with the seq that wrote it) and publishes them to the change log at
    ``output``; events without user id or time go to ``rejected_output``.
    Both writes replace the batch's own folder, so a replayed batch changes
    nothing. The table is the per-cell value with the largest seq over all
    batches, which equals a one-shot load whatever the arrival order.
    """
    spark = session_for_state(spark, state_partitions)
    events = read_file_stream(spark, source, VIEW_EVENTS_SCHEMA, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish_batch(cell_changes(batch), output, batch_id)
        publish_batch(pageviews.unkeyable(batch), rejected_output, batch_id)

    return start(events.writeStream.foreachBatch(write_batch), checkpoint, available_now, interval)


def _cells_with_seq(spark: SparkSession, output: str, version: str | None) -> DataFrame:
    """Per row key the latest cells, the ``seq`` that wrote each, and the last
    batch that held the key; from ``version`` and the batches after it."""
    changes = read_changes(spark, output)
    if version:
        folded = spark.read.parquet(version)
        last = folded.agg(F.coalesce(F.max(BATCH_COLUMN), F.lit(-1))).first()[0]
        changes = folded.unionByName(changes.where(F.col(BATCH_COLUMN) > last))
    latest = [x for c in CELLS for x in (F.max_by(c, f"{c}_seq").alias(c), F.max(f"{c}_seq").alias(f"{c}_seq"))]
    return changes.groupBy("row_key").agg(*latest, F.max(BATCH_COLUMN).alias(BATCH_COLUMN))


def read_page_view_table(spark: SparkSession, output: str, version: str | None = None) -> DataFrame:
    """Current keyed page-view table ``row_key, user_id, page``. With a
    ``version`` written by ``compact_page_view_table`` only the batches after it
    are read from the change log."""
    return _cells_with_seq(spark, output, version).select("row_key", *CELLS)


def compact_page_view_table(spark: SparkSession, output: str, table_path: str, version: str | None = None) -> None:
    """Write the current keyed page-view table as a new version at
    ``table_path``, in row-key order, starting from an earlier ``version`` if
    there is one. The version keeps the ``seq`` of each cell, so a late event
    still loses to a newer one."""
    write_keyed_table(_cells_with_seq(spark, output, version), "row_key", table_path)


KEYS_SCHEMA = "row_key binary, ts_ms bigint"


def start_key_stage(
    spark: SparkSession,
    source: str,
    keys_output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """First stage of the distinct-view counts: each micro-batch's distinct
    ``row_key, ts_ms`` pairs of keyable events, appended under
    ``keys_output``.

    Within a batch the keys are made distinct by an ordinary aggregation
    with a partial phase, so copies of a re-sent key collapse per partition
    before any shuffle; streaming deduplication has no such phase and would
    send every copy of a hot key to one task. A replayed batch appends its
    keys again, which the second stage's deduplication absorbs.
    """
    spark = session_for_state(spark, state_partitions)
    events = read_file_stream(spark, source, VIEW_EVENTS_SCHEMA, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keys = pageviews.keyable(batch).select(
            rk.page_view_key(F.col("user_id"), F.col("ts_ms")).alias("row_key"), "ts_ms"
        )
        keys.distinct().write.mode("append").parquet(batch_path(keys_output, batch_id))

    return start(events.writeStream.foreachBatch(write_batch), checkpoint, available_now, interval)


def _two_stages(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    max_files_per_trigger: int | None,
    available_now: bool,
    interval: str | None,
    second_stage: Callable[[DataFrame, str], StreamingQuery],
) -> StreamingQuery | list[StreamingQuery]:
    """Run the key stage, then ``second_stage`` over its output. When only
    available input is processed, the key stage finishes first so that the
    second stage sees all of its output; otherwise both keep running."""
    root = checkpoint.rstrip("/")
    keys_output = f"{root}/distinct_keys"
    first = start_key_stage(spark, source, keys_output, f"{root}/key_stage", max_files_per_trigger, available_now, interval)
    if available_now:
        first.awaitTermination()
    keys = read_file_stream(spark, f"{keys_output}/*", T.StructType.fromDDL(KEYS_SCHEMA), max_files_per_trigger)
    second = second_stage(keys.dropDuplicates(["row_key"]), f"{root}/count_stage")
    return second if available_now else [first, second]


def start_hourly_views(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    tz: str = "UTC",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
):
    """Keep distinct-key view counts per hour of day current.

    Two stages: per-batch distinct keys (``start_key_stage``), then a
    streaming deduplication on the row key that remembers every key already
    counted in the checkpoint's state store, so a re-sent event is never
    counted again however late it arrives. The per-hour counts are a stateful
    aggregation published per batch to ``output``.
    """
    spark = session_for_state(spark, state_partitions)

    def count_stage(keys: DataFrame, stage_checkpoint: str) -> StreamingQuery:
        counts = keys.groupBy(rk.hour_of_day(rk.view_time(F.col("ts_ms")), tz).alias("hour_of_day")).agg(
            F.count(F.lit(1)).alias("view_count")
        )
        writer = counts.writeStream.outputMode("update").foreachBatch(publisher(output))
        return start(writer, stage_checkpoint, available_now, interval)

    return _two_stages(spark, source, checkpoint, max_files_per_trigger, available_now, interval, count_stage)


def read_hourly_views(spark: SparkSession, output: str) -> DataFrame:
    """Current ``hour_of_day, view_count``."""
    return read_latest(spark, output, "hour_of_day", ["view_count"])


def _timed_views(events: DataFrame) -> DataFrame:
    """Keyable events with a valid time, as ``row_key, event_time``."""
    ts = F.col("ts_ms")
    return (
        pageviews.keyable(events)
        .where(rk.in_valid_range(ts))
        .select(rk.page_view_key(F.col("user_id"), ts).alias("row_key"), F.timestamp_millis(ts).alias("event_time"))
    )


def start_clock_hour_views(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
):
    """Keep distinct-key view counts per UTC calendar hour current, late
    events included in their own hour.

    The same two stages as ``start_hourly_views``: keys already seen and the
    open hourly windows live in the checkpoint's state store, and each batch
    publishes the windows whose counts changed. There is no watermark, so no
    event is dropped for lateness.
    """
    spark = session_for_state(spark, state_partitions)

    def count_stage(keys: DataFrame, stage_checkpoint: str) -> StreamingQuery:
        ts = F.col("ts_ms")
        counts = (
            keys.where(rk.in_valid_range(ts))
            .groupBy(F.window(F.timestamp_millis(ts), "1 hour"))
            .agg(F.count(F.lit(1)).alias("view_count"))
            .select(F.col("window.start").alias("hour_start"), "view_count")
        )
        writer = counts.writeStream.outputMode("update").foreachBatch(publisher(output))
        return start(writer, stage_checkpoint, available_now, interval)

    return _two_stages(spark, source, checkpoint, max_files_per_trigger, available_now, interval, count_stage)


def read_clock_hour_views(spark: SparkSession, output: str) -> DataFrame:
    """Current ``hour_start, view_count``."""
    return read_latest(spark, output, "hour_start", ["view_count"])


def start_late_view_windows(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Hourly event-time view counts, each window emitted once when closed.

    The watermark trails the largest event time seen by ``lateness``;
    events older than it are dropped. Two chained stateful aggregations in
    append mode: the first groups by window and row key, so copies of a
    re-sent view count once and are pre-aggregated per partition before the
    shuffle; the second counts keys per window. A window is appended to the
    table at ``output`` when the watermark passes its end, after which its
    state is freed. Events dated more than ``MAX_AHEAD_MS`` after their arrival
    are left out, since they would move the watermark past views that are on
    time. Windows still open at the end of the input are not
    emitted.

    Each micro-batch moves the watermark for the next one, so batches must follow the order of
    arrival. Set ``max_files_per_trigger`` only where files arrive in that order.
    """
    spark = session_for_state(spark, state_partitions)
    events = read_file_stream(spark, source, VIEW_EVENTS_SCHEMA, max_files_per_trigger)
    views = _timed_views(events.where(F.col("ts_ms") <= F.col("received_ms") + MAX_AHEAD_MS))
    keys = (
        views.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"), "row_key")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    windows = (
        keys.groupBy(F.window(F.window_time("window"), "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("view_count"))
        .select(F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end"), "view_count")
    )
    writer = windows.writeStream.outputMode("append").format("parquet").option("path", output)
    return start(writer, checkpoint, available_now, interval)
