"""Texts, sources and dialogues at the edges; all of them are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tallyframe.llm.boilerplate import without_boilerplate
from tallyframe.llm.personal_data import patterns, personal_data
from tallyframe.llm.perspectives import rotate_perspectives
from tallyframe.llm.source_mixing import mix_sources


def test_addresses_with_thousands_of_zeros(spark):
    text = "0" * 10_000 + ".1.1.1 and 1.2.3." + "0" * 9_000 + "255 not 1.2.3.0256"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = personal_data(docs).collect()
    assert [text[s.start : s.end].strip("0") for s in row.spans if s.kind == "ip"] == [".1.1.1", "1.2.3." + "0" * 9_000 + "255"]


def test_patterns_equal_the_plain_expressions():
    kinds = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def right(kind: int, found: str) -> bool:
        digits = re.sub(r"[^0-9]", "", found)
        if kind == 1:
            return all(int(x) <= 255 for x in found.split("."))
        if kind == 2:
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == 0 or 10 <= len(digits) <= 15

    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices(["1", "0", "25", "4111 1111 1111 1111", ".", "-", " ", "+", "@", "a", "b.co", "(", ")", "é", "%"], k=rng.randint(1, 25)))
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(kinds) for m in re.finditer(p, text) if right(k, m[0]))
        assert patterns(text) == expected, text


def test_tiny_sources_are_repeated_as_often_as_needed(spark):
    rows = [(i, "x" * 1_000_000, "large") for i in range(4)] + [(9, "y", "tiny")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    copies = got.filter("source = 'tiny'").selectExpr("count(*)", "count(DISTINCT copy)", "min(copy)").first()
    assert abs(copies[0] - 2_000_000) < 10_000 and copies[0] == copies[1] and copies[2] >= 1


def test_every_part_of_a_dialogue_has_its_instructions(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "system", "Be brief.")] + [(1, t, "AB"[t % 2], f"turn {t}") for t in range(2, 600)] + [(1, 300, "system", "Later.")]
    got = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    parts = defaultdict(list)
    for r in got:
        parts[r.speaker].append(r)
        assert r.rendered.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>system\nBe brief.<|im_end|>\n")
        assert r.rendered.count("Be kind.") == 1 and ("Later." in r.rendered) == (r.part == 0)
    assert {k: sorted(r.part for r in v) for k, v in parts.items()} == {"A": [0, 1], "B": [0, 1]}
    assert sum(r.n_turns for r in parts["A"]) == len(turns) + 2


def test_boilerplate_equals_a_plain_count(spark):
    rng = random.Random(5)
    licence = "Licensed under the terms of this site."
    lines = ["}", "  }", "```", "Summary", "Home", licence, licence.upper(), "", " \t", "Subscribe to our weekly newsletter now"]
    rows = []
    for i in range(300):
        body = [f"int f{i}_{k}() {{" for k in range(3)] + rng.choices(lines[:5], k=4) + [x for x in lines[5:] if rng.random() < 0.05]
        rng.shuffle(body)
        rows.append((i, "\n".join(body), ["a", "b", None][i % 3], 1, "x"))
    rows += [(900, None, "a", 1, "x"), (901, "", "a", 1, "x"), (902, rows[0][1], "a", 1, "x")]
    pages = {(r[2], r[1]) for r in rows if r[1] is not None}
    key = lambda x: x.strip(" ").lower()
    held, total = Counter(), Counter(host for host, _ in pages)
    for host, text in pages:
        held.update({(host, key(x)) for x in text.split("\n")})
    gone = lambda host, x: any(c.isalnum() for c in x) and held[host, key(x)] >= 10 and held[host, key(x)] > (0.3 if len(x.strip(" ")) < 20 else 0.001) * total[host]
    expected = {i: None if t is None else "\n".join(x for x in t.split("\n") if not gone(h, x)) for i, t, h, *_ in rows}
    schema = "doc_id long, text string, source string, n_lines_removed int, line string"
    got = without_boilerplate(spark.createDataFrame(rows, schema)).collect()
    assert {r.doc_id: r.text for r in got} == expected and len(got) == len(rows)
    assert any(r.n_lines_removed for r in got) and all(r.text.count("}") == t.count("}") for r, t in ((r, dict((x[0], x[1]) for x in rows)[r.doc_id]) for r in got if r.text))
    assert without_boilerplate(spark.createDataFrame([], schema)).count() == 0
