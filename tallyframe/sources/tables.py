"""Declared schemas and readers for the project's stored tables.

Nothing is inferred: every reader applies a fixed schema, so a file with a
drifted layout fails loudly instead of silently changing column types, and
Parquet scans read only the columns a plan needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lines of a text scan: source file, byte offset of the line, line text.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_offset", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Page views as the loader receives them.
VIEW_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("received_ms", T.LongType()),
    ]
)

# The stored keyed page-view table: row key and the cells info:userId, info:page.
PAGE_VIEW_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.BinaryType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("page", T.StringType()),
    ]
)

# The stored per-flight totals table keyed by flight number.
AIR_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("flight_number", T.StringType()),
        T.StructField("total_dep_delay", T.LongType()),
        T.StructField("note", T.StringType()),
        T.StructField("written_ms", T.LongType()),
    ]
)

# Writes to the keyed page-view table, logged batch by batch.
VIEW_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_key", T.BinaryType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("page", T.StringType()),
    ]
)

SCHEMAS = {
    "view_changes": VIEW_CHANGES_SCHEMA,
    "flight_lines": LINES_SCHEMA,
    "text_lines": LINES_SCHEMA,
    "view_events": VIEW_EVENTS_SCHEMA,
    "page_view_rows": PAGE_VIEW_ROWS_SCHEMA,
    "air_totals": AIR_TOTALS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_lines")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_events")


def page_view_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_view_rows")


def view_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_changes")


def air_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "air_totals")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Text scan of a file or folder: one row per line, as ``file_name`` and
    ``value``.

    Lines split at LF, CR and CRLF. The file path comes from the scan's hidden
    metadata column, so it costs no extra pass.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )
