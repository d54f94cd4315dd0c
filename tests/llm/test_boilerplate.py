"""Boilerplate on a small part of a site's pages; all texts are made up."""

from __future__ import annotations

from tallyframe.llm.boilerplate import without_boilerplate


def test_rare_boilerplate_goes_and_shared_prose_stays(spark):
    licence, quote, rare = "Licensed under the terms below.", "As they said, so it was.", "A line of few pages."

    def text(i: int) -> str:
        lines = [f"page {i}", licence if i % 200 == 0 else "", quote if i < 15 else "", f"end {i}"]
        return "\n".join(lines)

    rows = [(i, text(i), "large") for i in range(20_000)] + [(30_000 + i, f"{rare}\n{i}", "small") for i in range(9)]
    got = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    changed = {r.doc_id: r.text for r in got.filter("n_lines_removed > 0").collect()}
    assert changed == {i: text(i).replace(f"{licence}\n", "") for i in range(0, 20_000, 200)}
