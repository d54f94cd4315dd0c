"""Who visits, and where visits lead: users per period from daily summaries, and
the importance of pages from the moves between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import rowkeys as rk
from tallyframe.operators.pageviews import VISIT_GAP_MS
from tallyframe.sources.locations import materialize

# HLL sketch size: 2^15 buckets, a relative standard error of about 0.6%, so that the
# difference of three estimates stays within 5%.
SKETCH_LG_K = 15


def timed_views(rows: DataFrame) -> DataFrame:
    """``user_hash, ts_ms, row_key, page`` of the stored views whose key can be
    decoded."""
    key = F.col("row_key")
    return rows.where(rk.key_ok(key)).select(F.substring(key, 1, rk.DIGEST_LENGTH).alias("user_hash"), rk.key_time(key).alias("ts_ms"), key, "page")


def daily_users(rows: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``day`` (UTC) and ``users``, a sketch of the users who viewed a page that
    day. A day's sketch takes at most 2^lg_k bytes, however many users it has."""
    day = F.date_from_unix_date(F.floor(F.col("ts_ms") / F.lit(rk.MS_PER_DAY)).cast("int"))
    return timed_views(rows).groupBy(day.alias("day")).agg(F.hll_sketch_agg("user_hash", lg_k).alias("users"))


def active_users(days: DataFrame) -> DataFrame:
    """Distinct and returning users of each calendar month and each week from
    Monday: ``period, start_date, approx_users, approx_returning``, from stored
    ``daily_users``.

    Users return if they were there in the period directly before as well. Their number
    is what the two periods have together less than apart."""
    day = F.col("day")
    periods = days.select(
        "users",
        F.explode(
            F.array(
                F.struct(F.lit("month").alias("period"), F.trunc(day, "month").alias("start_date")),
                F.struct(F.lit("week").alias("period"), F.trunc(day, "week").alias("start_date")),
            )
        ).alias("x"),
    )
    periods = periods.groupBy("x.period", "x.start_date").agg(F.hll_union_agg("users").alias("users"))
    following = F.when(F.col("period") == "month", F.add_months("start_date", 1)).otherwise(F.date_add("start_date", 7))
    before = periods.select("period", following.alias("start_date"), F.col("users").alias("earlier"))
    size = lambda sketch: F.hll_sketch_estimate(sketch).cast("double")
    both = size("users") + size("earlier") - size(F.hll_union("users", "earlier"))
    return periods.join(before, ["period", "start_date"], "left").select(
        "period", "start_date", size("users").alias("approx_users"), F.greatest(F.coalesce(both, F.lit(0.0)), F.lit(0.0)).alias("approx_returning")
    )


def page_moves(rows: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """``source, target, moves``: how often a user went from one page to another
    with at most ``gap_ms`` between the two views.

    Only views with a page count, in the order of their times, then row keys. They are put in order within
    slots of ``gap_ms`` on the clock; a slot's last view is followed by the first
    one of the user's next slot. So no sort holds all views of a very active user."""
    views = timed_views(rows).where(F.col("page").isNotNull())
    views = views.withColumn("slot", F.floor(F.col("ts_ms") / F.lit(gap_ms)))
    view = F.struct("ts_ms", "row_key", "page")
    inside = Window.partitionBy("user_hash", "slot").orderBy("ts_ms", "row_key")
    within = views.select(view.alias("one"), F.lead(view).over(inside).alias("two"))
    slots = views.groupBy("user_hash", "slot").agg(F.min(view).alias("first"), F.max(view).alias("one"))
    between = slots.select("one", F.lead("first").over(Window.partitionBy("user_hash").orderBy("slot")).alias("two"))
    near = (F.col("two.ts_ms") - F.col("one.ts_ms") <= gap_ms) & (F.col("one.page") != F.col("two.page"))
    pairs = within.union(between).where(near).select(F.col("one.page").alias("source"), F.col("two.page").alias("target"))
    return pairs.groupBy("source", "target").agg(F.count(F.lit(1)).alias("moves"))


def page_importance(rows: DataFrame, follow: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """``page, importance``: the share of time that a reader spends on each page
    who follows the users' moves with probability ``follow`` and else, or where no
    move leads on, goes to any page.

    Each step sends every page's importance along its moves in one join and one
    grouping, and is stored, so a lost executor costs a re-read. The steps end
    when no page changes by more than ``tolerance`` of its value."""
    moves = materialize(page_moves(rows))
    leaving = moves.groupBy(F.col("source").alias("page")).agg(F.sum("moves").alias("leaving"))
    pages = timed_views(rows).where(F.col("page").isNotNull()).select("page").distinct().join(leaving, "page", "left")
    pages = materialize(pages)
    n, ends = pages.agg(F.count(F.lit(1)), F.count(F.when(F.col("leaving").isNull(), 1))).first()
    rank = pages.withColumn("importance", F.lit(1.0 / max(n, 1)))
    stuck, change = ends / max(n, 1), 1.0
    while n and change > tolerance:
        sent = rank.select(F.col("page").alias("source"), (F.col("importance") / F.col("leaving")).alias("each"))
        got = moves.join(sent, "source").groupBy(F.col("target").alias("page")).agg(F.sum(F.col("each") * F.col("moves")).alias("got"))
        value = (1 - follow + follow * stuck) / n + follow * F.coalesce("got", F.lit(0.0))
        rank = materialize(rank.withColumnRenamed("importance", "old").join(got, "page", "left").select("page", "leaving", "old", value.alias("importance")))
        moved = F.max(F.abs(F.col("importance") - F.col("old")) / F.col("importance"))
        change, stuck = rank.agg(moved, F.coalesce(F.sum(F.when(F.col("leaving").isNull(), F.col("importance"))), F.lit(0.0))).first()
        rank = rank.drop("old")
    return rank.select("page", "importance")
