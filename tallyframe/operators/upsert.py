"""Keyed-table semantics on immutable files: last write per cell wins.

A keyed store replaces a cell's visible value on every write and treats a
missing cell as "never written". Here a table is a DataFrame with a unique key
column and one column per cell; NULL means "not written", so a NULL in a newer
row never erases an older value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def latest_values(rows: DataFrame, key: str, columns: Sequence[str], order: Column | str) -> DataFrame:
    """One row per ``key``: each column holds its value from the row with the
    greatest ``order`` among rows where that column is not NULL.

    ``order`` must be unique within a key (e.g. an arrival sequence number).
    ``max_by`` is an ordinary aggregate with a partial phase, so a key repeated
    in a large share of rows is collapsed per partition before the shuffle.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    return rows.groupBy(key).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_col)).alias(c) for c in columns]
    )


def merge_latest(
    stored: DataFrame,
    updates: DataFrame,
    key: str,
    columns: Sequence[str],
    written: tuple[str, Column] | None = None,
) -> DataFrame:
    """Apply ``updates`` (one row per key) on top of ``stored`` (one row per
    key): every update ranks above every stored value.

    For each column in ``columns`` the result holds the update's value where
    it is not NULL, else the stored one. Stored columns outside ``columns``
    keep their stored value (NULL for new keys); stored keys without an update
    pass through unchanged. ``written`` names a column and the value it gets in
    rows that are new or changed, so applying the same updates again changes
    nothing.

    Both tables are read once and meet in one shuffle by ranges of the key, so
    the result is ready to be sorted and written in key order.
    """
    both = stored.withColumn("__rank", F.lit(0)).unionByName(
        updates.select(key, *columns, F.lit(1).alias("__rank")), allowMissingColumns=True
    )
    names = [c for c in both.columns if c not in (key, "__rank")]
    latest = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("__rank"))).alias(c) for c in names]
    old = [F.max(F.when(F.col("__rank") == 0, F.col(c))).alias(f"__old_{c}") for c in columns]
    merged = both.repartitionByRange(key).groupBy(key).agg(*latest, *old, F.min("__rank").alias("__first"))
    if written:
        column, value = written
        changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"__old_{c}")) for c in columns], F.col("__first") == 1)
        merged = merged.withColumn(column, F.when(changed, value).otherwise(F.col(column)))
    return merged.select(*[c for c in both.columns if c != "__rank"])
