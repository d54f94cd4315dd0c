"""Chances of a late arrival: on held-out months and on flights made up for the test."""

from __future__ import annotations

import pytest

from tallyframe.operators.prediction import fit_lateness, flights_before_departure, lateness
from tallyframe.plans import flights
from tallyframe.sources import tables


def _number(text: str) -> int | None:
    digits = text[1:] if text[:1] in ("+", "-") else text
    return int(text) if digits.isascii() and digits.isdigit() and -(2**31) <= int(text) < 2**31 else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_later_months_are_scored_well(spark, data_root, folder):
    learned, expected = {}, {}
    for r in tables.flight_lines(spark, f"{data_root}/{folder}").collect():
        f = r.value.rstrip(",").split(",")
        if r.value.startswith("Year") or len(f) < 19 or (month := _number(f[1])) is None:
            continue
        delay = _number(f[14])
        late = None if delay is None else delay >= 15
        if 1 <= month <= 9 and late is not None:
            learned[r.file_name, r.line_offset] = late
        if 10 <= month <= 12:
            expected[r.file_name, r.line_offset] = late
    rows = flights.flight_delay_prediction(spark, f"{data_root}/{folder}").collect()
    assert {(r.file_name, r.line_offset): r.late for r in rows} == expected and len(rows) == len(expected)
    assert all(0 <= r.p_late <= 1 for r in rows)
    if len(learned) >= 10_000:
        share = sum(learned.values()) / len(learned)
        known = [r for r in rows if r.late is not None]
        assert sum((r.p_late - r.late) ** 2 for r in known) <= 1.01 * sum((share - r.late) ** 2 for r in known)


def _lines(spark, rows):
    line = lambda carrier, delay: ",".join(["2008", "1", "2", "3", "x", "930", "x", "x", carrier, "7", "N1", "x", "x", "x", delay, "x", "AAA", "BBB", "100"])
    return spark.createDataFrame([("f", i, line(*r)) for i, r in enumerate(rows)], "file_name string, line_offset long, value string")


def test_carriers_that_are_always_late(spark):
    rows = flights_before_departure(_lines(spark, [("AA", "40"), ("BB", "-3"), ("CC", "NA")] * 100))
    chance = {r.carrier: r.p_late for r in lateness(rows, fit_lateness(rows)).join(rows.drop("late"), ["file_name", "line_offset"]).collect()}
    assert chance["AA"] > 0.75 > 0.25 > chance["BB"] and abs(chance["CC"] - 0.5) < 0.1


def test_nothing_to_learn_from(spark):
    rows = flights_before_departure(_lines(spark, [("AA", "NA")]))
    assert [round(r.p_late, 6) for r in lateness(rows, fit_lateness(rows)).collect()] == [0.5]
