"""Visits followed live: a user's views without a pause of more than 30 minutes.

Events may arrive late by ``LATEST_MS`` at most, in the order in which they were
received. So once an event received at some time has been seen, no view from more than that
long before can come any more, and visits that ended earlier are final.

::

    <output>/closed/batch_id=N   visits that batch N found final
    <output>/open/batch_id=N     the views of all other visits after batch N, and a row
                                 without a user that holds the latest arrival so far

A batch starts from the open views that the batch before it left and replaces its own
folders when it runs again, so stops and restarts neither lose nor repeat a
view. Where the stream is cut into batches makes no difference to the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions import rowkeys as rk
from tallyframe.operators.pageviews import VISIT_GAP_MS, keyable
from tallyframe.sources.tables import VIEW_EVENTS_SCHEMA
from tallyframe.streaming.common import (
    BATCH_COLUMN,
    batch_path,
    publish_batch,
    read_changes,
    read_file_stream,
    session_for_state,
    start,
)

# Events received later than this after their view are left out.
LATEST_MS = 10 * rk.MS_PER_DAY
VISIT = ["user_id", "start_ms"]
OPEN_VIEWS = "user_id string, ts_ms bigint, page string, seq bigint"


def merged_views(events: DataFrame) -> DataFrame:
    """One row for each user and time: ``user_id, ts_ms, page, seq``, with the
    non-NULL page of the largest ``seq``."""
    named = F.when(F.col("page").isNotNull(), F.col("seq"))
    return events.groupBy("user_id", "ts_ms").agg(F.max_by("page", named).alias("page"), F.max(named).alias("seq"))


def with_visit_times(views: DataFrame) -> DataFrame:
    """``views`` with ``start_ms`` and ``end_ms`` of the visit that each is part of."""
    in_order = Window.partitionBy("user_id").orderBy("ts_ms")
    before, after = F.lag("ts_ms").over(in_order), F.lead("ts_ms").over(in_order)
    opens = before.isNull() | (F.col("ts_ms") - before > VISIT_GAP_MS)
    closes = after.isNull() | (after - F.col("ts_ms") > VISIT_GAP_MS)
    marked = views.withColumns({"opened": F.when(opens, F.col("ts_ms")), "closed": F.when(closes, F.col("ts_ms"))})
    # Both run from one end of the user's views to the other; a frame up to the last row is computed anew for each row.
    backwards = Window.partitionBy("user_id").orderBy(F.desc("ts_ms"))
    start_ms = F.last("opened", ignorenulls=True).over(in_order)
    end_ms = F.last("closed", ignorenulls=True).over(backwards)
    return marked.withColumns({"start_ms": start_ms, "end_ms": end_ms}).drop("opened", "closed")


def visits_of(views: DataFrame) -> DataFrame:
    """``user_id, start_ms, end_ms, view_count, entry_page, exit_page`` from the
    result of ``with_visit_times``."""
    return views.groupBy(*VISIT).agg(
        F.max("ts_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("view_count"),
        F.min_by("page", "ts_ms").alias("entry_page"),
        F.max_by("page", "ts_ms").alias("exit_page"),
    )


def start_visits(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Follow the visits in the events arriving under ``source``. Each batch
    writes the visits that have become final, and keeps only the views of the others,
    those of about the last ten days."""
    spark = session_for_state(spark, state_partitions)
    events = read_file_stream(spark, source, VIEW_EVENTS_SCHEMA, max_files_per_trigger)
    closed_path, open_path, timed_path = f"{output}/closed", f"{output}/open", f"{checkpoint.rstrip('/')}/timed_views"

    def follow(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        in_time = (F.col("received_ms") - F.col("ts_ms") <= LATEST_MS) & rk.in_valid_range(F.col("ts_ms"))
        views = keyable(batch).where(in_time).select("user_id", "ts_ms", "page", "seq")
        arrivals = batch.select(F.col("received_ms").alias("ts_ms"))
        if batch_id:
            earlier = session.read.schema(OPEN_VIEWS).parquet(batch_path(open_path, batch_id - 1))
            views = views.union(earlier.where(F.col("user_id").isNotNull()))
            arrivals = arrivals.union(earlier.where(F.col("user_id").isNull()).select("ts_ms"))
        latest = arrivals.agg(F.max("ts_ms").alias("ts_ms"))
        publish_batch(with_visit_times(merged_views(views)), timed_path, batch_id)
        timed = session.read.parquet(batch_path(timed_path, batch_id))
        # No event that is still to come can be this early.
        final = F.coalesce(F.col("end_ms") < latest.scalar() - LATEST_MS - VISIT_GAP_MS, F.lit(False))
        publish_batch(visits_of(timed.where(final)), closed_path, batch_id)
        still_open = timed.where(~final).select("user_id", "ts_ms", "page", "seq")
        publish_batch(still_open.unionByName(latest, allowMissingColumns=True), open_path, batch_id)

    return start(events.writeStream.foreachBatch(follow), checkpoint, available_now, interval)


def read_visits(spark: SparkSession, output: str) -> DataFrame:
    """All visits so far: the final ones and, as they stand, those still open."""
    last = read_changes(spark, f"{output}/open").agg(F.max(BATCH_COLUMN)).first()[0]
    views = spark.read.schema(OPEN_VIEWS).parquet(batch_path(f"{output}/open", last)).where(F.col("user_id").isNotNull())
    return read_changes(spark, f"{output}/closed").drop(BATCH_COLUMN).unionByName(visits_of(with_visit_times(views)))
