"""Shifts of an airport's usual delay against a plain loop, and planted ones."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import pytest

from tallyframe.operators.delays import shifts
from tallyframe.plans import flights
from tallyframe.sources import tables


def test_planted_shifts_and_false_alarms():
    """Made-up series of 60 level days, then 4 spreads more. Every shift is found
    within 5 days. With only 30 days to learn from, a sixth of the series have a
    false alarm in the 30 level days after them (16.4% of 20,000 series)."""
    rng, series = random.Random(1), 2000
    found = alarms = 0
    for _ in range(series):
        first = next(shifts([(i, rng.gauss(10, 5) + 20 * (i >= 60)) for i in range(100)]))
        alarms += first[0] < 60
        found += 60 <= first[0] <= 64 and first[1] == "up"
    assert found + alarms == series and 0.14 < alarms / series < 0.19
    assert list(shifts([(i, 1.0) for i in range(29)])) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_airport_shifts(spark, data_root, folder):
    totals = defaultdict(lambda: [0, 0])
    number = lambda x: x.removeprefix("-").removeprefix("+").isascii() and x.lstrip("+-").isdigit() and len(x) - len(x.lstrip("+-")) <= 1 and -(2**31) <= int(x) < 2**31
    for (value,) in tables.flight_lines(spark, f"{data_root}/{folder}").select("value").collect():
        f = value.rstrip(",").split(",")
        if value.startswith("Year") or len(f) < 17 or not all(x.isascii() and x.isdigit() for x in f[:3]) or not (f[15].startswith("NA") or number(f[15])):
            continue
        try:
            day = date(*map(int, f[:3]))
        except ValueError:
            continue
        own = totals[f[16], day]
        own[0] += 0 if f[15].startswith("NA") else int(f[15])
        own[1] += 1
    series = defaultdict(list)
    for (airport, day), (total, n) in sorted(totals.items()):
        series[airport].append((day, total / n))
    expected = set()
    for airport, days in series.items():
        start = 0
        while start + 30 <= len(days):
            usual = sum(x for _, x in days[start : start + 30]) / 30
            s = max(1, (sum((x - usual) ** 2 for _, x in days[start : start + 30]) / 30) ** 0.5)
            up, down, start = 0, 0, start + 30
            while start < len(days) and up <= 5 and down <= 5:
                z = (days[start][1] - usual) / s
                up, down, start = max(0, up + z - 0.5), max(0, down - z - 0.5), start + 1
            if up > 5 or down > 5:
                expected.add((airport, days[start - 1][0], "up" if up > 5 else "down", round(usual, 9)))
    got = {(r.airport, r.shift_date, r.direction, round(r.usual_delay, 9)) for r in flights.airport_delay_shifts(spark, f"{data_root}/{folder}").collect()}
    assert got == expected
