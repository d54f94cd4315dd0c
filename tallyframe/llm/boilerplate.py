"""Removing lines that repeat across the pages of a site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.common_lines import common_lines, has_word, line_hash

#: Lines of fewer characters are short.
SHORT = 20


def without_boilerplate(docs: DataFrame, most_share: float = 0.001, most_short_share: float = 0.3, least_pages: int = 10, host: str = "source") -> DataFrame:
    """``docs`` with each ``text`` freed of boilerplate lines, and the column
    ``n_lines_removed``. All rows stay, and texts without such lines are unchanged.

    A line is boilerplate if more than ``most_share`` of the distinct pages of
    its ``host`` hold it, and at least ``least_pages`` of them. Short lines, which
    pages share by chance, need ``most_short_share``, and lines without a letter or
    digit, such as a closing bracket, always stay. Case and outer
    blanks make no difference. Rows without a host form one host. Null texts stay null.

    Licence lines and the like stand on well under 1% of a host's pages, lines
    that a few related pages share on fewer than one in a thousand. Lines are matched one by
    one, so a host may have any number of common ones."""
    lines = F.split("text", "\n")
    telling = lambda x: has_word(x) & x.rlike(r"[\p{L}\p{N}]")
    hashed = F.transform(F.filter(lines, telling), lambda x: F.struct(line_hash(x).alias("line"), F.least(F.char_length(F.trim(x)), F.lit(SHORT)).alias("size")))
    pages = docs.filter("text IS NOT NULL").select(F.col(host).alias("host"), F.xxhash64("text").alias("text_hash"), hashed.alias("lines"))
    share = F.when(F.col("size") < SHORT, most_short_share).otherwise(most_share)
    common = common_lines(pages, share, least_pages).withColumnsRenamed({"host": "of", "line": "common"})
    found = pages.select("host", "text_hash", F.explode("lines.line").alias("line")).join(common, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("common")))
    found = found.groupBy("host", "text_hash").agg(F.collect_set("line").alias("__common")).withColumnsRenamed({"host": "__host", "text_hash": "__hash"})
    common_line = lambda x: F.coalesce(telling(x) & F.array_contains("__common", line_hash(x)), F.lit(False))
    out = docs.drop("n_lines_removed").join(found, F.col(host).eqNullSafe(F.col("__host")) & (F.xxhash64("text") == F.col("__hash")), "left")
    out = out.withColumn("__lines", F.when(F.col("__common").isNotNull(), lines)).withColumn("__kept", F.filter("__lines", lambda x: ~common_line(x)))
    removed = F.coalesce(F.size("__lines") - F.size("__kept"), F.lit(0)).cast("long")
    text = F.when(removed > 0, F.array_join("__kept", "\n")).otherwise(F.col("text"))
    columns = [c for c in docs.columns if c != "n_lines_removed"]
    return out.select(*[text.alias(c) if c == "text" else F.col(c) for c in columns], removed.alias("n_lines_removed"))
