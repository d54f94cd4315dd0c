"""Writing keyed tables and quarantined rows as Parquet.

A keyed table is written in key order: range-partitioned on the key and
sorted within each file, so a file's row-group statistics cover a narrow key
range and lookups by key prune most of the table. Range partitioning samples
the keys first, so a key prefix shared by many rows (a hot user) is split over
several files instead of landing in one.

Parquet files are immutable; an update writes a new table version to a new
location, and writing to a location that exists fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_keyed_table(df: DataFrame, key: str, path: str, num_partitions: int | None = None) -> None:
    """Write ``df`` to ``path`` laid out in ``key`` order; fails if ``path``
    exists.

    Without ``num_partitions`` the range count comes from
    ``spark.sql.shuffle.partitions`` and adaptive execution merges adjacent
    small ranges up to its advisory partition size, so file sizes follow the
    data; give the session at least table size / advisory size partitions.
    """
    ranged = df.repartitionByRange(num_partitions, key) if num_partitions else df.repartitionByRange(key)
    write_key_ranges(ranged, key, path)


def write_key_ranges(df: DataFrame, key: str, path: str) -> None:
    """Write ``df``, whose partitions already hold ranges of ``key``, in key
    order without another shuffle; fails if ``path`` exists."""
    df.sortWithinPartitions(key).write.mode("errorifexists").parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a new location; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Set rows aside at ``path`` (Parquet) for inspection; written even when
    empty, so a run always leaves a record of what it rejected."""
    df.write.mode("errorifexists").parquet(path)
