"""Mixing sources to target weights by repeating documents at random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.storage import saved

#: Larger means are drawn as a sum of draws whose mean is at most this.
MOST_MEAN = 16
#: More copies than a draw ever gives, and draws in one array.
COPIES, DRAWS = 100, 1 << 16


def uniform(*seed: Column) -> Column:
    """A number from 0 to 1 (exclusive) that depends on ``seed`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*seed), 11) * F.lit(2.0**-53)


def _distribution(mean: Column) -> Column:
    """The Poisson distribution function of ``mean`` at 0, 1, 2, ... up to
    where it rounds to 1."""
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))

    def add(done: Column, k: Column) -> Column:
        p = done["p"] * mean / k
        return F.struct(p.alias("p"), (done["sum"] + p).alias("sum"), F.concat(done["all"], F.array(done["sum"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")), start, add, lambda done: done["all"])


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, size: float = 1.0, seed: int = 0) -> DataFrame:
    """``docs`` with each document repeated so that every ``source`` gets its
    share of the text, in random order. The column ``copy`` numbers a
    document's repetitions from 1.

    ``weights`` (``source``, ``weight``) gives the shares, scaled to a sum of 1;
    sources that it leaves out are dropped, and without it all sources weigh the
    same. The result holds about ``size`` times the characters of ``docs``. A
    document's count follows a Poisson distribution whose mean is its source's
    target size over its actual size, so it depends on the document alone and
    not on its partition. Documents repeated more than about ``MOST_MEAN`` times have
    gaps in their numbers, and may have any number of copies. Documents without a source form one source; null and
    empty texts count as one character."""
    chars = F.greatest(F.coalesce(F.char_length("text"), F.lit(0)), F.lit(1))
    sizes = docs.groupBy("source").agg(F.sum(chars).alias("chars"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.lit(1.0))
    else:
        given = weights.groupBy(F.col("source").alias("of")).agg(F.sum("weight").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    weighed = saved(weighed, "source_mixing")
    whole = weighed.agg(F.sum("weight").alias("weights"), F.sum("chars").alias("total"))
    mean = F.lit(size) * F.col("weight") / F.col("weights") * F.col("total") / F.col("chars")
    rates = weighed.join(F.broadcast(whole)).select(F.col("source").alias("__source"), mean.alias("__mean"), F.greatest(F.lit(1), F.ceil(mean / MOST_MEAN)).cast("long").alias("__draws"))
    rates = saved(rates.select("__source", "__draws", _distribution(F.col("__mean") / F.col("__draws")).alias("__below")), "source_mixing")

    # Draws and copies become rows step by step, so no array grows with a document's count.
    drawn = docs.drop("copy").withColumn("__seed", F.xxhash64(F.lit(seed), "doc_id", "text")).join(rates, F.col("source").eqNullSafe(F.col("__source")))
    drawn = drawn.withColumn("__block", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(__draws - 1) div {DRAWS}"))))
    drawn = drawn.withColumn("__draw", F.explode(F.sequence(F.col("__block") * DRAWS, F.least(F.col("__draws"), (F.col("__block") + 1) * DRAWS) - 1)))
    count = F.size(F.filter("__below", lambda below: below <= uniform(F.col("__seed"), F.col("__draw"))))
    drawn = drawn.withColumn("__count", count).filter("__count > 0")
    copies = drawn.withColumn("copy", F.explode(F.sequence(F.col("__draw") * COPIES + 1, F.col("__draw") * COPIES + F.col("__count")))).withColumn("__order", F.xxhash64("__seed", F.lit("order"), "copy"))
    return copies.repartition("__order").sortWithinPartitions("__order").select(*[c for c in docs.columns if c != "copy"], "copy")
