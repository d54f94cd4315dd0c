"""Tab-separated reports: ``key<TAB>value`` lines, no header, quoting or
escaping, in ascending key order.

Writing never replaces an existing path: each run writes to a location of its
own and fails if that location already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def write_report(df: DataFrame, key: str, value: str, path: str, single_file: bool = False) -> None:
    """Write ``df`` as ``key<TAB>value`` lines ordered by ``key``.

    Ordering uses the typed key (strings by UTF-8 bytes, numbers
    numerically). By default the sort is a range-partitioned global sort, so
    part files follow each other in key order and no task holds the whole
    report. ``single_file=True`` coalesces to one task and sorts within it;
    use it only for results with a known small bound (e.g. 24 hours).
    """
    if single_file:
        ordered = df.coalesce(1).sortWithinPartitions(key)
    else:
        ordered = df.orderBy(key)
    line = F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    # Readers take U+FEFF at the start of a file for a byte-order mark and drop it,
    # so a file whose first word starts with it gets a mark before the word.
    # The low 33 bits of a row's id are its place in the task, which writes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    rows = ordered.select(line.alias("line"), first.alias("first"))
    marked = F.when(F.col("first") & F.col("line").startswith(BYTE_ORDER_MARK), F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    rows.select(marked.alias("value")).write.mode("errorifexists").option("maxRecordsPerFile", 0).text(path)


def read_report(spark: SparkSession, path: str, key: str, key_type: str, value: str, value_type: str = "long") -> DataFrame:
    """Read a report back as typed ``key, value`` columns.

    Keys never contain a tab (it is a word delimiter), so each line splits at
    its last tab.
    """
    lines = spark.read.text(path)
    return lines.select(
        F.substring_index("value", "\t", 1).cast(key_type).alias(key),
        F.substring_index("value", "\t", -1).cast(value_type).alias(value),
    )

