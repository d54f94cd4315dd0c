"""How delays spread along an aircraft's day and shift at an airport."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import fields as fl
from tallyframe.operators.flights import data_lines, departure_rule

# Field of the scheduled departure, and tail numbers that name no aircraft.
SCHEDULED = 5
NO_AIRCRAFT = ["", "0", "000000", "NA", "UNKNOW"]


def aircraft_days(lines: DataFrame) -> DataFrame:
    """Each leg of each aircraft's day and the delay that the leg before passed
    on to it: ``tail_number, year, month, day, leg_no, flight_number, delay,
    passed_on, root_leg``.

    A leg takes over at most its own departure delay and the arrival delay of the
    leg before. ``root_leg`` is the leg on which the delay began. Legs need whole numbers for
    the scheduled departure and both delays, and follow each other by the
    scheduled time, then by their place in the files. Copies of a line have the same
    place and count once.

    Copies, order and delays all come from one shuffle by aircraft and day."""
    f = F.col("fields")
    legs = data_lines(lines).select(
        fl.field(f, fl.TAIL_NUMBER).alias("tail_number"),
        *[fl.field(f, i).alias(name) for i, name in ((fl.YEAR, "year"), (fl.MONTH, "month"), (fl.DAY, "day"))],
        fl.field(f, fl.FLIGHT_NUMBER).alias("flight_number"),
        fl.strict_int(fl.field(f, SCHEDULED)).alias("scheduled"),
        fl.strict_int(fl.field(f, fl.ARR_DELAY)).alias("arrived"),
        fl.strict_int(fl.field(f, fl.DEP_DELAY)).alias("departed"),
        "file_name",
        "line_offset",
    )
    legs = legs.dropna(subset=["scheduled", "arrived", "departed"]).where(~F.col("tail_number").isin(NO_AIRCRAFT))
    day = Window.partitionBy("tail_number", "year", "month", "day").orderBy("scheduled", "file_name", "line_offset")
    before = F.lag(F.struct("file_name", "line_offset")).over(day)
    legs = legs.withColumn("copy", F.coalesce(before == F.struct("file_name", "line_offset"), F.lit(False))).where(~F.col("copy"))
    legs = legs.withColumns(
        {
            "leg_no": F.row_number().over(day).cast("long"),
            "delay": F.greatest("departed", F.lit(0)),
            "late_before": F.greatest(F.lag("arrived").over(day), F.lit(0)),
        }
    ).withColumn("passed_on", F.least("delay", "late_before"))
    root = F.last(F.when(F.col("passed_on") == 0, F.col("leg_no")), ignorenulls=True).over(day)
    return legs.select(
        "tail_number", "year", "month", "day", "leg_no", "flight_number", "delay", "passed_on", root.alias("root_leg")
    )


def _date(fields: Column) -> Column:
    """The date in a line's first three fields, NULL if they name none."""
    parts = [F.when(x.rlike(r"^[0-9]+\z"), x.try_cast("int")) for x in (fl.field(fields, i) for i in (fl.YEAR, fl.MONTH, fl.DAY))]
    return F.when(parts[0].between(1, 9999), F.format_string("%04d-%02d-%02d", *parts).try_cast("date"))


def daily_departure_delays(lines: DataFrame) -> DataFrame:
    """``airport, date, delay``: the mean departure delay of each day at each
    airport, over lines with a date, an origin and a valid delay."""
    f = F.col("fields")
    delay, valid = departure_rule(f)
    rows = data_lines(lines).where(valid & (F.size(f) > fl.ORIGIN)).select(fl.field(f, fl.ORIGIN).alias("airport"), _date(f).alias("date"), delay.alias("delay"))
    return rows.where(F.col("date").isNotNull()).groupBy("airport", "date").agg((F.sum("delay") / F.count(F.lit(1))).alias("delay"))


def shifts(days: Iterator[tuple], learn: int = 30, slack: float = 0.5, limit: float = 5.0) -> Iterator[tuple]:
    """The days on which a series of (day, value) in order leaves its usual level,
    as (day, ``up`` or ``down``, usual value).

    ``learn`` values give the level and its spread (1 at least). After them the distances from
    the level, in spreads and less ``slack``, add up in each direction and never
    fall below 0. When a sum passes ``limit`` the level has shifted and is learned
    anew from the next day on (a CUSUM test). On steady normal values about one series in six
    gives a false alarm within 30 days of learning from 30."""
    days = iter(days)
    while len(first := [value for _, value in islice(days, learn)]) == learn:
        usual = sum(first) / learn
        spread = max(1.0, (sum((x - usual) ** 2 for x in first) / learn) ** 0.5)
        up = down = 0.0
        for day, value in days:
            z = (value - usual) / spread
            up, down = max(0.0, up + z - slack), max(0.0, down - z - slack)
            if up > limit or down > limit:
                yield day, "up" if up > limit else "down", usual
                break


def delay_shifts(days: DataFrame) -> DataFrame:
    """``airport, shift_date, direction, usual_delay``: when the usual delay of an
    airport shifts and stays there, from ``daily_departure_delays``. A task holds a
    row for each day of one airport."""

    def find(airport: pd.DataFrame) -> pd.DataFrame:
        airport = airport.sort_values("date")
        found = list(shifts(zip(airport["date"], airport["delay"], strict=True)))
        return pd.DataFrame([(airport["airport"].iloc[0], *x) for x in found], columns=["airport", "shift_date", "direction", "usual_delay"])

    return days.groupBy("airport").applyInPandas(find, "airport string, shift_date date, direction string, usual_delay double")
