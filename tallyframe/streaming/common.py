"""Shared pieces of the streaming jobs: file-stream sources, triggers and
per-batch publishing.

Sources are folders that receive Parquet files; Spark's file source records
which files each micro-batch read in the query's checkpoint, so a restarted
query resumes exactly after the last committed batch.

Results that are updated in place (running counts, keyed cells) are
published as an append-only change log: micro-batch ``N`` writes its changed
rows to ``<output>/batch_id=N``, replacing that folder if the batch is run
again after a failure. Replays are therefore idempotent and, together with the
checkpoint, every row is reflected exactly once. The current table is the
latest change per key (``read_latest``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyframe.operators.upsert import latest_values

BATCH_COLUMN = "batch_id"


def session_for_state(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session a streaming query is built in.

    Stateful operators partition their state by ``spark.sql.shuffle.partitions``
    and keep that count for the life of the checkpoint, committing one
    state file per partition and batch. ``state_partitions`` sizes it for
    one query without touching the caller's session: the query is built in
    a new session that starts with the caller's settings.
    ``None`` uses the caller's session as it is.
    """
    if not state_partitions:
        return spark
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return session


def read_file_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the rows of Parquet files arriving under ``source`` (a
    folder or a glob), read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint. ``available_now`` processes what
    has arrived (in as many batches as the source limits allow) and stops;
    otherwise it runs continuously, every ``interval`` when given."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def batch_path(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def publish_batch(rows: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows to its own change-log folder,
    replacing it when the batch is replayed."""
    rows.write.mode("overwrite").parquet(batch_path(output, batch_id))


def publisher(output: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function publishing each batch to ``output``."""

    def publish(rows: DataFrame, batch_id: int) -> None:
        publish_batch(rows, output, batch_id)

    return publish


def read_changes(spark: SparkSession, output: str) -> DataFrame:
    """All published changes, with their ``batch_id``."""
    return spark.read.parquet(output)


def read_latest(spark: SparkSession, output: str, key: str, columns: Sequence[str]) -> DataFrame:
    """Current state of a change log: per key, each column's latest
    non-NULL published value."""
    return latest_values(read_changes(spark, output), key, columns, BATCH_COLUMN)
