"""Streaming jobs over on-time flight lines as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators import flights
from tallyframe.plans.flights import TOTALS_COLUMNS, refresh_totals
from tallyframe.sources.tables import LINES_SCHEMA
from tallyframe.streaming.common import (
    BATCH_COLUMN,
    batch_path,
    publish_batch,
    read_changes,
    read_file_stream,
    session_for_state,
    start,
)

RECORD_COLUMNS = ["file_name", "line_offset", "flight_number", "arr_delay", "dep_delay", "distance", "parse_ok"]


def start_departure_totals(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    rejected_output: str,
    stored: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Keep the totals table ``stored`` current as lines arrive.

    Two queries share the source. One keeps running sums by the strict rule in
    the checkpoint's state store. After each micro-batch it upserts the totals
    that changed and writes the whole table, one row per flight number, as a
    new version under ``output`` (``read_totals``). A replayed batch starts from
    the version before it, so it changes nothing. The other query appends
    rejected lines, with file name and offset, to ``rejected_output`` through
    the exactly-once file sink.
    """
    spark = session_for_state(spark, state_partitions)
    lines = read_file_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    totals = flights.departure_delay_totals(lines, on_error="drop")
    changes = f"{checkpoint.rstrip('/')}/changed_totals"

    def upsert_batch(changed: DataFrame, batch_id: int) -> None:
        publish_batch(changed, changes, batch_id)
        read = changed.sparkSession.read
        before = read.parquet(batch_path(output, batch_id - 1) if batch_id else stored)
        publish_batch(refresh_totals(before, read.parquet(batch_path(changes, batch_id))), output, batch_id)

    totals_query = start(
        totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
        f"{checkpoint.rstrip('/')}/totals",
        available_now,
        interval,
    )
    rejected_query = start(
        flights.rejected_departure_lines(lines).writeStream.format("parquet").option("path", rejected_output),
        f"{checkpoint.rstrip('/')}/rejected",
        available_now,
        interval,
    )
    return [totals_query, rejected_query]


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """The totals table after the last finished batch."""
    last = read_changes(spark, output).agg(F.max(BATCH_COLUMN)).first()[0]
    return spark.read.parquet(batch_path(output, last)).select(*TOTALS_COLUMNS)


def start_flight_record_ingest(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append typed flight records for every line arriving under ``source``
    to the table at ``output``.

    The file sink commits each micro-batch's files in its own log, and the
    checkpoint records which input files each batch read, so across stops
    and restarts each input row yields exactly one record; readers of
    ``output`` see only committed files. Records have all columns of the
    batch job's table and, like it, are partitioned by the month folder of
    their source file (``source_month``).
    """
    spark = session_for_state(spark, state_partitions)
    lines = read_file_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    records = flights.parse_flights(lines).withColumn("source_month", flights.file_month(F.col("file_name")))
    writer = records.writeStream.format("parquet").option("path", output).partitionBy("source_month")
    return start(writer, checkpoint, available_now, interval)


def read_ingested_records(spark: SparkSession, output: str) -> DataFrame:
    """Committed records of the ingest: where each line comes from, its flight
    number, delays, distance and parse flag."""
    return spark.read.parquet(output).select(*RECORD_COLUMNS)
