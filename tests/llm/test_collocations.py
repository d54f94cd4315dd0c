"""Phrase counts and collocations against plain Python; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tallyframe.llm import collocations as module
from tallyframe.llm.collocations import collocations, phrase_counts

SCHEMA = "doc_id long, text string, lang string, n long, range string"


def counted(rows) -> dict[str, Counter]:
    out = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            out[lang or "und"][""] += len(words)
            for size in (1, 2, 3):
                out[lang or "und"].update(" ".join(words[k : k + size]) for k in range(len(words) - size + 1))
    return out


def ranked(counts: dict[str, Counter], least: int, most: int) -> list[tuple]:
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if " " in p and a >= least}
        rows: list[tuple] = []
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {q} " and q != phrase and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            cuts = []
            for k in range(1, len(words)):
                l, r = f[" ".join(words[:k])], f[" ".join(words[k:])]
                cuts.append((1_000_000 * a * a // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            rows.append((-score, -a, phrase.encode(), (lang, phrase, a, l, r, f[""], score)))
        out += [(row[3][0], i, *row[3][1:]) for i, row in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    words = ["New", "york", "City", "é", "É", "日本", "\x1c", "it's", "x y", *("".join(rng.choices("abcd", k=3)) for _ in range(30))]
    def text(n: int) -> str:
        return "".join(rng.choice([rng.choice(words), "New york city", "of the", "Of the year"]) + rng.choice([" ", " ", "\t", "  ", ". ", ",", "\n", "\x0b"]) for _ in range(n))
    out = [(i, text(rng.randint(0, 60)), ["en", "de", None][i % 3], 1, "x") for i in range(200)]
    return [*out, (300, None, "en", 1, "x"), (301, "", "fr", 1, "x"), (302, " .,\n", "fr", 1, "x"), (303, text(3000), "en", 1, "x"), (303, "tie a tie a tie a", "en", 1, "x")]


@pytest.mark.parametrize("shard,range_bytes", [(2_000_000, 8_000_000), (500, 2_000)])
def test_collocations(spark, rows, monkeypatch, shard, range_bytes):
    monkeypatch.setattr(module, "SHARD_WORDS", shard)
    monkeypatch.setattr(module, "RANGE_BYTES", range_bytes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = counted(rows)
    counts = phrase_counts(docs, least=5)
    got = {(r.lang, r.phrase): r.n for r in counts.collect()}
    assert got == {(lang, p): n for lang, f in expected.items() for p, n in f.items() if n >= 5 or (n and not p)}
    for most in (7, 2000):
        assert sorted(map(tuple, collocations(counts, most).collect())) == ranked(expected, 5, most)


def test_no_documents(spark):
    counts = phrase_counts(spark.createDataFrame([], SCHEMA))
    assert counts.count() == 0 and collocations(counts).count() == 0


def test_products_beyond_64_bits(spark):
    rows = [("en", "", 10**12), ("en", "a", 9 * 10**11), ("en", "b", 8 * 10**11), ("en", "a b", 7 * 10**11)]
    (row,) = collocations(spark.createDataFrame(rows, "lang string, phrase string, n long")).collect()
    assert row.score == 1_000_000 * 49 // 72
