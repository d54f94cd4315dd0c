"""Departure-delay totals that stay right when source files are replaced.

The store keeps each file's share of the totals. When a file is delivered again, its
earlier share is taken back and the new one added, so no other file is read again.

::

    <store>/shares/delivery=N   file_name, flight_number, total, lines
    <store>/totals/delivery=N   flight_number, total, lines

Deliveries are numbered from 0 in the order in which they come. Taking in a delivery again
under its number writes the same folders anew, so a failed run can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import fields as fl
from tallyframe.operators.flights import departure_rule, with_fields

SHARE = ["flight_number", "total", "lines"]


def file_shares(lines: DataFrame) -> DataFrame:
    """``file_name, flight_number, total, lines``: what each file adds to each
    flight's total, over lines that pass the strict departure rule. The other lines of
    a file count under a NULL flight number, so a file without a valid line is
    known to have come."""
    delay, valid = departure_rule(F.col("fields"))
    valid = valid & ~fl.is_header(F.col("value"))
    flight = F.when(valid, fl.field(F.col("fields"), fl.FLIGHT_NUMBER))
    return (
        with_fields(lines)
        .groupBy("file_name", flight.alias("flight_number"))
        .agg(F.coalesce(F.sum(F.when(valid, delay)), F.lit(0)).cast("long").alias("total"), F.count(F.lit(1)).alias("lines"))
    )


def _folder(store: str, table: str, delivery: int) -> str:
    return f"{store.rstrip('/')}/{table}/delivery={delivery}"


def take_in(spark: SparkSession, lines: DataFrame, store: str, delivery: int) -> None:
    """Take in whole files: ``lines`` holds every line of each, and replaces what an
    earlier delivery had under the same ``file_name``."""
    own = _folder(store, "shares", delivery)
    # In file order, so that later reads of a few files skip most of a folder.
    file_shares(lines).repartitionByRange("file_name", "flight_number").sortWithinPartitions("file_name").write.mode("overwrite").parquet(own)
    shares = spark.read.parquet(own).select("file_name", *SHARE)
    changes = shares.select(*SHARE)
    if delivery:
        earlier = spark.read.parquet(f"{store.rstrip('/')}/shares").where(F.col("delivery") < delivery)
        earlier = earlier.join(shares.select("file_name").distinct(), "file_name", "left_semi")
        last = earlier.groupBy("file_name").agg(F.max("delivery").alias("delivery"))
        taken_back = earlier.join(last, ["file_name", "delivery"], "left_semi")
        before = spark.read.parquet(_folder(store, "totals", delivery - 1))
        changes = changes.union(taken_back.select("flight_number", -F.col("total"), -F.col("lines"))).union(before.select(*SHARE))
    totals = changes.where(F.col("flight_number").isNotNull()).groupBy("flight_number").agg(F.sum("total").alias("total"), F.sum("lines").alias("lines"))
    totals.where(F.col("lines") > 0).write.mode("overwrite").parquet(_folder(store, "totals", delivery))


def read_totals(spark: SparkSession, store: str, delivery: int) -> DataFrame:
    """``flight_number, total_dep_delay`` after a delivery."""
    return spark.read.parquet(_folder(store, "totals", delivery)).select("flight_number", F.col("total").alias("total_dep_delay"))


def corrections(spark: SparkSession, store: str, delivery: int) -> DataFrame:
    """The totals after a delivery and their ``correction``, the difference from
    the delivery before it."""
    before = read_totals(spark, store, delivery - 1).withColumnRenamed("total_dep_delay", "earlier")
    correction = F.col("total_dep_delay") - F.coalesce("earlier", F.lit(0))
    return read_totals(spark, store, delivery).join(before, "flight_number", "left").select("flight_number", "total_dep_delay", correction.alias("correction"))
