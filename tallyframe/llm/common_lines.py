"""Lines that many documents of one host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import saved


def line_hash(line: Column) -> Column:
    """A line without its case and outer blanks, as a hash."""
    return F.xxhash64(F.lower(F.trim(line)))


def has_word(line: Column) -> Column:
    """Whether a line holds anything but ASCII blanks."""
    return F.trim(line, F.lit(" \t\x0b\f\r")) != ""


def widespread_lines(docs: DataFrame, least_documents: int) -> DataFrame:
    """``host`` and ``line``, the lines found in at least ``least_documents``
    distinct documents of the host. ``docs`` is as for ``common_lines``."""
    docs = docs.select("host", "text_hash", F.array_distinct("lines").alias("lines")).dropDuplicates(["host", "text_hash"])
    counted = docs.select("host", F.explode("lines").alias("line")).groupBy("host", "line").count()
    return saved(counted.filter(F.col("count") >= least_documents).select("host", "line"), "common_lines")


def common_lines(docs: DataFrame, most_share: Column, least_documents: int) -> DataFrame:
    """``host`` and ``line``, the hashes of lines found in more than ``most_share``
    of the host's documents and in ``least_documents`` at least.

    ``docs`` has a row for each document: ``host``, ``text_hash`` and ``lines``,
    structs of a ``line`` hash and its ``size``, on which ``most_share`` may
    depend. Exact copies within a host count as one document."""
    docs = docs.select(F.col("host"), "text_hash", F.array_distinct("lines").alias("lines")).dropDuplicates(["host", "text_hash"])
    # Each document sends a row more, the null line, which counts the host's documents.
    counted = docs.select("host", F.explode(F.concat("lines", F.array(F.lit(None)))).alias("x")).groupBy("host", "x.line", "x.size").count()
    counted = saved(counted.filter((F.col("count") >= least_documents) | F.col("line").isNull()), "common_lines")
    totals = counted.filter("line IS NULL").select(F.col("host").alias("of"), F.col("count").alias("documents"))
    common = counted.filter("line IS NOT NULL").join(totals, F.col("host").eqNullSafe(F.col("of"))).filter(F.col("count") > most_share * F.col("documents"))
    return saved(common.select("host", "line").distinct(), "common_lines")
