"""Phone numbers that a text repeats in other forms; all numbers are made up."""

from __future__ import annotations

from tallyframe.llm.personal_data import learn_weights, personal_data


def found(df, weights=None) -> dict:
    text = {r.doc_id: r.text for r in df.collect()}
    return {r.doc_id: [(s.kind, text[r.doc_id][s.start : s.end], s.base) for s in r.spans] for r in personal_data(df, weights).collect()}


def test_repeated_numbers_in_groups(spark):
    full = "+1 555 010 4477"
    forms = ["555 010 4477", "(555) 010-4477", "(555)010-4477", "555-010-4477", "1 (555) 010 4477"]
    rows = [(i, f"phone {full} again {form}, and 77 or 12 34") for i, form in enumerate(forms)]
    got = found(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got == {i: [("phone", full, True), ("phone", form, False)] for i, form in enumerate(forms)}


def test_repeats_without_a_full_form(spark):
    known = [(i, f"order {i} of {i % 9}: Tel. +1 555-010-{4000 + i}") for i in range(200)]
    weights = learn_weights(spark.createDataFrame(known, "doc_id long, text string"))
    rows = [(100, "Tel. 555-010-4477, later Tel. 555-010-4477")]
    others = ["12345678", "2024-05-17", "978-3-1614-8410-0", "4111111111111112", "da39a3ee5e6b4b0d3255bfef95601890afd80709"]
    rows += [(200 + i, f"Tel. {x} and Tel. {x}") for i, x in enumerate(others[1:])] + [(300, f"order {others[0]}, again order {others[0]}")]
    got = found(spark.createDataFrame(rows, "doc_id long, text string"), weights)
    assert [x[0] for x in got[100]] == ["phone", "phone"] and all("555-010-4477" in x[1] for x in got[100])
    assert not any(got[i] for i in got if i >= 200)
