"""Chat samples that teach a model to speak as each participant in turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, turns_per_sample: int = 512) -> DataFrame:
    """One row for each participant of each dialogue: ``conv_id``, ``speaker``,
    ``part``, ``n_turns``, ``rendered`` and ``mask``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and
    ``text``. In ``rendered`` the speaker's turns are the assistant's, all
    others are named users', and those of ``system`` stay the system's, who is
    no participant. ``mask`` lists the ranges (``start``, ``end``, in code
    points, end exclusive) to train on: what the speaker says, with the end
    mark. A part covers ``turns_per_sample`` turn numbers, so a dialogue of any
    length makes samples of bounded size; parts in which the speaker is silent
    have an empty mask. Every part begins with the system's turns that open the dialogue.

    Repeated rows count once; rows that share a turn number follow by role,
    then text. A null text is an empty one, a null turn comes before turn 0. Rows
    without a conv_id or role are left out. Marks inside a text are broken up
    with a blank so that they stay text."""
    turns = turns.select("conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.filter("conv_id IS NOT NULL AND role IS NOT NULL").distinct()
    speakers = turns.filter("role <> 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()
    turns = turns.withColumn("part", F.floor(F.greatest("turn", F.lit(0)) / turns_per_sample))
    later = turns.filter("part > 0").select("conv_id", F.col("part").alias("later")).distinct()
    first = turns.filter("role <> 'system'").groupBy("conv_id").agg(F.min("turn").alias("first"))
    opening = turns.filter("role = 'system'").join(later, "conv_id").join(first, "conv_id").filter("turn < first AND part < later")
    turns = turns.union(opening.select("conv_id", "turn", "role", "text", F.col("later").alias("part")))
    seen = turns.join(speakers, "conv_id").groupBy("conv_id", "speaker", "part")
    said = seen.agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("said"))

    def plain(text: Column) -> Column:
        return F.replace(text, F.lit("<|"), F.lit("< |"))

    def head(turn: Column) -> Column:
        named = F.concat(F.lit("user name="), plain(F.regexp_replace(turn["role"], r"\s+", "_")))
        return F.concat(F.lit(OPEN), F.when(turn["role"] == F.col("speaker"), "assistant").when(turn["role"] == "system", "system").otherwise(named), F.lit("\n"))

    pieces = F.transform("said", lambda x: F.struct(head(x).alias("head"), F.concat(plain(x["text"]), F.lit(CLOSE)).alias("body"), (x["role"] == F.col("speaker")).alias("own")))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def extend(done: Column, x: Column) -> Column:
        start = done["at"] + F.char_length(x["head"])
        end = start + F.char_length(x["body"])
        return F.struct(end.alias("at"), F.when(x["own"], F.concat(done["mask"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(done["mask"]).alias("mask"))

    mask = F.aggregate("pieces", F.struct(F.lit(0).alias("at"), none.alias("mask")), extend, lambda done: done["mask"])
    rendered = F.array_join(F.transform("pieces", lambda x: F.concat(x["head"], x["body"])), "")
    return said.withColumn("pieces", pieces).select("conv_id", "speaker", "part", F.size("said").alias("n_turns"), rendered.alias("rendered"), mask.alias("mask"))
