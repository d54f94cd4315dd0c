"""Judging web captures by the blocklists in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Keys over which a frequent domain or host is spread; list entries are copied to each.
SALTS = 16


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``domain``, ``since`` and ``until`` (exclusive, null if still
    in force) from dated ``entries`` (``list``, ``domain``, ``listed``,
    ``dated``), where ``listed`` tells additions from removals. Of entries of
    the same time, a removal counts. Entries without a domain or date are left out."""
    dated = entries.filter("domain IS NOT NULL AND dated IS NOT NULL").groupBy("list", F.lower("domain").alias("domain"), "dated").agg(F.min(F.coalesce("listed", F.lit(False))).alias("listed"))
    until = F.lead("dated").over(Window.partitionBy("list", "domain").orderBy("dated"))
    return dated.withColumn("until", until).filter("listed").select("list", "domain", F.col("dated").alias("since"), "until")


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row for each row of ``captures`` (``page_id``, ``url``,
    ``fetched``): these, ``host``, ``lists`` (sorted names of the lists that
    held the host or a parent domain at that time) and ``blocked``.

    Hosts are compared without case, user, port or a closing dot. A URL without
    a host, or a capture without a time, is on no list. Rows with equal columns
    give equal rows.

    Each host is looked up once, and only captures of hosts that were ever on a
    list are compared with its intervals. Hosts of one top domain, and
    captures of one host, are spread over ``SALTS`` keys."""
    authority = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    host = F.nullif(F.lower(F.rtrim(authority, F.lit("."))), F.lit(""))
    captures = captures.select("page_id", "url", "fetched", host.alias("host"))
    labels = F.split("host", "\\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fetches = captures.filter("host IS NOT NULL AND fetched IS NOT NULL").select("host", "fetched").distinct()
    salts, salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))), lambda column: F.pmod(F.xxhash64(column), F.lit(SALTS)).cast("int")
    domains = fetches.select("host").distinct().select("host", salt("host").alias("salt"), F.explode(parents).alias("domain"))
    intervals = domains.join(validity_intervals(entries).select("*", salts.alias("salt")), ["domain", "salt"])
    intervals = intervals.select("host", "list", "since", "until", salts.alias("salt"))
    active = (F.col("since") <= F.col("fetched")) & (F.col("until").isNull() | (F.col("fetched") < F.col("until")))
    held = fetches.withColumn("salt", salt("fetched")).join(intervals, ["host", "salt"]).filter(active).groupBy("host", "fetched").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    out = captures.join(held, ["host", "fetched"], "left")
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return out.select("page_id", "url", "fetched", "host", lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
