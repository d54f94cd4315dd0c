"""Shaping results as keyed-store cells: ``row_key, family, qualifier, value``.

Keys and values are bytes in the layouts a keyed store holds: text as UTF-8,
totals as decimal text, means as 4-byte big-endian integers. Each is a
projection over its input, so it streams without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import rowkeys as rk


def delay_total_cells(totals: DataFrame) -> DataFrame:
    """One ``info:delayTime`` cell per flight: key and total as UTF-8 text
    (decimal, ``-`` for negatives, no ``+`` or leading zeros)."""
    return totals.select(
        rk.utf8(F.col("flight_number")).alias("row_key"),
        F.lit("info").alias("family"),
        F.lit("delayTime").alias("qualifier"),
        rk.utf8(F.col("total_dep_delay").cast("string")).alias("value"),
    )


def arrival_mean_cells(means: DataFrame) -> DataFrame:
    """One ``avg:`` cell (empty qualifier) per flight, the mean as a 4-byte
    big-endian two's-complement integer."""
    return means.select(
        rk.utf8(F.col("flight_number")).alias("row_key"),
        F.lit("avg").alias("family"),
        F.lit("").alias("qualifier"),
        rk.big_endian_int(F.col("avg_arr_delay")).alias("value"),
    )


def page_view_cells(rows: DataFrame) -> DataFrame:
    """``info:userId`` and ``info:page`` cells of the stored page-view rows.

    A NULL cell is not written, so it yields no row; an empty string yields an
    empty value. The key is copied byte for byte.
    """
    cells = F.array(
        F.struct(F.lit("info").alias("family"), F.lit("userId").alias("qualifier"), rk.utf8(F.col("user_id")).alias("value")),
        F.struct(F.lit("info").alias("family"), F.lit("page").alias("qualifier"), rk.utf8(F.col("page")).alias("value")),
    )
    return (
        rows.select("row_key", F.inline(cells))
        .where(F.col("value").isNotNull())
        .select("row_key", "family", "qualifier", "value")
    )
