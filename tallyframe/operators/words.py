"""Word counting over a corpus of text lines.

Every row of the input is one line and counts, so a line delivered twice is
counted twice. Counting is a grouped count: Spark pre-aggregates per partition
before the shuffle, so very frequent words ("the", "of") and very long lines
never concentrate in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import clean_token, pieces


def tokens(lines: DataFrame, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of ``column``, as ``word`` (quotation marks removed),
    with the columns ``keep`` of its line.

    Empty pieces from leading or trailing delimiters are dropped before the
    marks are removed, so a lone mark still yields the empty word.
    """
    return (
        lines.select(*keep, F.explode(pieces(F.col(column))).alias("token"))
        .where(F.length("token") > 0)
        .select(clean_token(F.col("token")).alias("word"), *keep)
    )


def count_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word, word_count``: how many tokens of each distinct word."""
    return tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


# HLL sketch size: 2^14 buckets, a relative standard error of about 0.8%.
DISTINCT_SKETCH_LG_K = 14


def estimate_distinct_words(lines: DataFrame, column: str = "value", lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    """One row, ``approx_distinct_words``: HyperLogLog estimate of the number
    of distinct words from a sketch of ``2^lg_k`` buckets.

    Each task keeps a fixed-size sketch, so memory does not grow with the
    vocabulary and only sketches cross the shuffle; small vocabularies are
    counted almost exactly by the sketch's sparse modes. Sketches pass over
    empty strings, so each word enters with a character before it.
    """
    return tokens(lines, column).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "word"), lg_k)).cast("double").alias("approx_distinct_words")
    )


def frequent_words(lines: DataFrame, column: str = "value", min_share: Fraction = Fraction(1, 1000)) -> DataFrame:
    """``word, approx_count`` for every word making up at least ``min_share``
    of all tokens.

    Counts come from the partially aggregated grouped count, so they are
    exact. The token total is a scalar subquery over the same aggregate, which
    Spark evaluates once and reuses through exchange reuse; the threshold test
    is integer arithmetic, free of rounding.
    """
    share = Fraction(min_share)
    counts = count_words(lines, column)
    total = counts.select(F.sum("word_count")).scalar()
    keep = F.col("word_count") * F.lit(share.denominator) >= total * F.lit(share.numerator)
    return counts.where(keep).select("word", F.col("word_count").cast("double").alias("approx_count"))


def search_index(lines: DataFrame) -> DataFrame:
    """For every word the files that contain it: ``word, file_name,
    occurrences, first_offset, file_count, weight``.

    ``first_offset`` is the offset of the first line with the word, and
    ``file_count`` the number of files that have it. ``weight`` is
    ``occurrences * ln(files / file_count)`` over all files, those without
    words included, so a word that is everywhere weighs 0.

    Occurrences are counted where the lines are read. What is joined afterwards
    has one row per word and file, however often a word occurs.
    """
    postings = (
        tokens(lines, keep=["file_name", "line_offset"])
        .groupBy("word", "file_name")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_offset").alias("first_offset"))
    )
    file_counts = postings.groupBy("word").agg(F.count(F.lit(1)).alias("file_count"))
    files = lines.select(F.count_distinct("file_name")).scalar()
    return postings.join(file_counts, "word").select(
        "word",
        "file_name",
        "occurrences",
        "first_offset",
        "file_count",
        (F.col("occurrences") * F.log(files / F.col("file_count"))).alias("weight"),
    )
