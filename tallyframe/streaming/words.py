"""Running word counts over text lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators.words import count_words
from tallyframe.sources.tables import LINES_SCHEMA
from tallyframe.streaming.common import publisher, read_file_stream, read_latest, session_for_state, start


def start_word_count(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep word counts of every line arriving under ``source`` current.

    The same grouped count as the batch job runs as a stateful aggregation:
    counts live in the checkpoint's state store, and each micro-batch
    publishes the words whose counts changed to the change log at
    ``output``. After a restart from the same checkpoint no line is counted
    twice or missed.
    """
    spark = session_for_state(spark, state_partitions)
    counts = count_words(read_file_stream(spark, source, LINES_SCHEMA, max_files_per_trigger))
    writer = counts.writeStream.outputMode("update").foreachBatch(publisher(output))
    return start(writer, checkpoint, available_now, interval)


def read_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current ``word, word_count`` from the published change log."""
    return read_latest(spark, output, "word", ["word_count"])
