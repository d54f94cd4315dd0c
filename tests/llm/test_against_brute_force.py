"""The corpus operations against plain Python over small documents.

All texts, addresses, numbers and insults here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import repeated_passages, toxicity
from tallyframe.llm.decontamination import contaminated_documents, without_contaminated
from tallyframe.llm.near_duplicates import near_duplicates, without_near_duplicates
from tallyframe.llm.personal_data import KINDS, personal_data
from tallyframe.llm.perspectives import rotate_perspectives
from tallyframe.llm.repeated_passages import remove_repeated_passages
from tallyframe.llm.source_mixing import mix_sources
from tallyframe.llm.url_lists import listed_captures

SCHEMA = "doc_id long, text string, source string, copy string, host string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["the", "of", "é", "Ü", *("".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(900))]
    prose = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ".\n", ","]) for _ in range(n))
    passage, long = prose(60), prose(4000)
    near = long.split(" ")
    near[50] = near[700] = "changed"
    out = [None, "", " \n\t", "one", "One", "a" * 900, "a" * 450, long, " ".join(near), long.upper(), prose(30) + passage + prose(90), passage + prose(40), passage]
    for _ in range(12):
        base = prose(rng.randint(5, 120))
        words = base.split(" ")
        words[len(words) // 2] = "other"
        out += [base, base, " ".join(words)]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, (None, "a text without an id", "s0", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: tuple(r)[1:] for r in df.collect() if r["doc_id"] is not None}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates(docs, empty, size):
    sets = {}
    for i, t in enumerate(texts()):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(docs, size)
    assert by_id(got) == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert got.count() == docs.count() and near_duplicates(empty).count() == 0
    assert {r.doc_id for r in without_near_duplicates(docs, size).collect()} == {None, *(i for i in sets if group[i] == i)}


def test_families_of_many_blocks(spark, monkeypatch):
    """Two made-up texts that drift apart word by word, so that their last
    versions are only linked with the first over many others, and unlike
    versions that share half of their words with them."""
    monkeypatch.setattr("tallyframe.llm.near_duplicates.BLOCK_BYTES", 5_000)
    rng, rows = random.Random(3), []
    for start in "ab":
        words = [f"{start}{k}" for k in range(120)]
        for version in range(50):
            words[rng.randrange(120)] = f"{start}new{version}"
            rows.append(list(words))
        rows += [words[:60] + [f"{start}{n}x{k}" for k in range(60)] for n in range(5)]
    rng.shuffle(rows)
    sets = [{tuple(x[k : k + 5]) for k in range(len(x) - 4)} for x in rows]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if x == high else x for x in group]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == dict(enumerate(group))
    assert max(Counter(group).values()) > 20


@pytest.mark.parametrize("length", [40, 200])
def test_repeated_passages(docs, empty, length, monkeypatch):
    data = [(t or "").encode() for t in texts()]
    counts = Counter(t[p : p + length] for t in data for p in range(len(t) - length + 1))
    expected = {}
    for i, t in enumerate(data):
        gone = np.zeros(len(t), dtype=bool)
        for p in range(len(t) - length + 1):
            if counts[t[p : p + length]] > 1:
                gone[p : p + length] = True
        rest = bytes(x for x, g in zip(t, gone, strict=True) if not g)
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        expected[i] = (len(t), int(gone.sum()), runs, rest, hashlib.sha256(rest).hexdigest())
    got = remove_repeated_passages(docs, length)
    assert by_id(got.withColumn("kept", F.col("kept"))) == expected
    assert remove_repeated_passages(empty, length).count() == 0
    monkeypatch.setattr(repeated_passages, "RANGE_NAMES", 20_000)  # several ranges and homes
    assert by_id(remove_repeated_passages(docs, length)) == expected


def test_decontamination(spark, docs, empty):
    long = texts()[7].split(" ")
    items = [("a", " ".join(long[100:130]).upper()), ("b", " ".join(long[110:125])), ("c", "one"), ("d", None), ("e", ""), (None, "changed"), ("f", "not in there at all")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    windows = defaultdict(set)
    for name, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(name)
    expected = {}
    for i, text in enumerate(texts()):
        words, hit, names = split(text), set(), set()
        for window, of in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= of
        expected[i] = (len(words), len(hit), sorted(names - {None}))
    assert by_id(contaminated_documents(docs, benchmark).drop("text_hash")) == expected
    assert {r.doc_id for r in without_contaminated(docs, benchmark).collect()} == {None, *(i for i, x in expected.items() if not x[1])}
    assert contaminated_documents(empty, benchmark).count() == 0
    assert contaminated_documents(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_personal_data(spark, empty):
    phone, card = "+1 (555) 010-4477", "4111 1111 1111 1111"
    rows = [
        (1, f"é call {phone} or mail a.b+c@ex-ample.co.uk, _x@y.z"),
        (2, f"card {card} not 4111 1111 1111 1112; hosts 10.0.0.255 and 10.0.0.256"),
        (3, f"phone {phone} again 555-010-4477 and 77"),
        (4, None),
        (5, "9" * 5000 + "@" + "a" * 5000),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    text = dict(rows)
    got = {r.doc_id: [(s.kind, text[r.doc_id][s.start : s.end], s.base) for s in r.spans] for r in personal_data(docs).collect()}
    assert got[1] == [("phone", phone, True), ("email", "a.b+c@ex-ample.co.uk", True), ("email", "_x@y.z", True)]
    assert got[2] == [("card", card, True), ("ip", "10.0.0.255", True)]
    assert [s for s in got[3] if s[2]] == [("phone", phone, True)] and {s[0] for s in got[3]} <= set(KINDS)
    assert ("phone", "555-010-4477", False) in got[3]
    assert got[4] == got[5] == [] and personal_data(empty).count() == 0


def test_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=40) + ["nasty fool"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, 0), (601, "", None)], "doc_id long, text string, label int")
    weights = toxicity.train(docs, docs.filter("doc_id < 400").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, weights).collect()}
    right = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows[400:]]
    assert sum(right) >= 0.95 * len(right) and scores[600] == scores[601] < 0.5
    assert not toxicity.train(empty, docs.select("doc_id", "label")).any()


def test_mixing_reaches_the_weights(spark, empty):
    rows = [(i, "x" * 50, "big" if i % 10 else "small") for i in range(4000)] + [(-1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0)], "source string, weight double")
    got = mix_sources(docs, weights)
    counts = Counter(r.source for r in got.collect())
    assert set(counts) == {"big", "small"} and abs(counts["big"] - 1000) < 130 and abs(counts["small"] - 3000) < 250
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, mix_sources(docs.repartition(7), weights).collect()))
    assert mix_sources(empty).count() == 0


def test_perspectives(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bo", None), (1, 2, "Bo", None), (1, 3, "Ann", "<|im_end|>"), (2, None, "Cy", "alone"), (None, 1, "Di", "x")]
    got = {(r.conv_id, r.speaker): r for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(1, "Ann"), (1, "Bo"), (2, "Cy")}
    ann = got[1, "Ann"]
    assert ann.rendered.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=Bo\n")
    assert [ann.rendered[m.start : m.end] for m in ann.mask] == ["Hi<|im_end|>\n", "< |im_end|><|im_end|>\n"] and ann.n_turns == 4


def test_url_lists_hold_at_fetch_time(spark):
    entries = [("spam", "bad.com", True, 10), ("spam", "bad.com", False, 20), ("spam", "bad.com", True, 30), ("adult", "x.bad.com", True, 15), ("spam", None, True, 1), ("spam", "tie.com", True, 5), ("spam", "tie.com", False, 5)]
    captures = [(1, "http://X.bad.com:80/a", 9), (2, "http://x.bad.com./a", 10), (3, "https://u@x.bad.com?q", 19), (4, "http://bad.com", 20), (5, "http://bad.com#a", 99), (6, "http://notbad.com", 15), (7, None, 15), (8, "http://bad.com", None), (9, "http://tie.com", 6)]
    got = listed_captures(spark.createDataFrame(captures, "page_id long, url string, fetched long"), spark.createDataFrame(entries, "list string, domain string, listed boolean, dated long"))
    assert {r.page_id: r.lists for r in got.collect() if r.blocked} == {2: ["spam"], 3: ["adult", "spam"], 5: ["spam"]}
    assert got.count() == len(captures)
