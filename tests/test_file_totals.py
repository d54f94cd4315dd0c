"""Totals after replacing source files equal a recount; all lines are made up."""

from __future__ import annotations

from collections import Counter

from tallyframe.plans import file_totals

SCHEMA = "file_name string, line_offset bigint, value string"


def line(flight: str, delay: object) -> str:
    fields = ["2008", "1", "3", *["0"] * 6, flight, *["0"] * 5, str(delay), "AAA", "BBB", "9"]
    return ",".join(fields)


def test_replacements_equal_a_recount(spark, scratch):
    deliveries = [
        {"a": [line("1", 5), line("2", 7), line("2", "NA"), "Year,Month"], "b": [line("1", 10), line("3", -2)], "c": [line("9", 1)]},
        {"a": [line("1", 6), line("4", 3)], "c": [line("9", "oops"), "x"]},
        {"a": [line("1", 6), line("4", 3)]},
        {"c": [line("9", 4)], "d": [line("1", 1)]},
        {"b": ["Year"]},
    ]
    files: dict[str, list[str]] = {}
    for number, delivery in enumerate(deliveries):
        files |= delivery
        rows = [(name, i, text) for name, texts in delivery.items() for i, text in enumerate(texts)]
        for _ in range(1 + (number == 1)):  # a repeated run changes nothing
            file_totals.take_in(spark, spark.createDataFrame(rows, SCHEMA), f"{scratch}/store", number)
        expected = Counter()
        for text in (t for texts in files.values() for t in texts if t.count(",") == 18 and "oops" not in t):
            fields = text.split(",")
            expected[fields[9]] += 0 if fields[15] == "NA" else int(fields[15])
        got = {r.flight_number: r.total_dep_delay for r in file_totals.read_totals(spark, f"{scratch}/store", number).collect()}
        assert got == expected
    changed = {r.flight_number: r.correction for r in file_totals.corrections(spark, f"{scratch}/store", 3).collect()}
    assert changed == {"1": 1, "3": 0, "4": 0, "9": 4}
