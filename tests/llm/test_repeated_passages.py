"""Repeated passages: hashes of byte strings, and rows with odd ids and texts.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np

from tallyframe.llm.hashing import BASE, BYTES, mixed, running_sums, substrings
from tallyframe.llm.repeated_passages import remove_repeated_passages


def test_strings_are_hashed_alike_wherever_they_start():
    data = np.random.default_rng(4).integers(0, 256, 70_000, dtype=np.uint8)  # longer than the kept weights
    for text in (data, data[:300]):
        sums = running_sums(text)
        for length in (1, 8, 100, 200):
            at = np.array([0, 7, len(text) - length])
            direct = [sum(int(BYTES[x]) * BASE ** (length - 1 - k) for k, x in enumerate(text[i : i + length])) % 2**64 for i in at]
            assert substrings(sums, length, at).tolist() == mixed(np.array(direct, dtype=np.uint64)).tolist()
            assert substrings(sums, length)[at].tolist() == substrings(sums, length, at).tolist()
            assert len(substrings(sums, length)) == len(text) - length + 1
    assert len(substrings(running_sums(data[:5]), 8)) == len(substrings(running_sums(data[:0]), 8)) == 0


def test_null_and_repeated_ids(spark):
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    passage, twice, alone, long = words(40), words(50), words(60), words(12_000)
    rows = [
        (1, twice), (1, twice), (2, "x" + passage), (2, alone), (None, passage + "y"), (None, None), (3, None), (3, ""),
        (4, long), (5, "z" + long[:70_000]),
    ]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got)
    n, m = len(passage), len(twice)
    assert found == sorted([
        (1, m, m, 1, b""), (1, m, m, 1, b""), (2, n + 1, n, 1, b"x"), (2, len(alone), 0, 0, alone.encode()),
        (0, n + 1, n, 1, b"y"), (0, 0, 0, 0, b""), (3, 0, 0, 0, b""), (3, 0, 0, 0, b""),
        (4, len(long), 70_000, 1, long[70_000:].encode()), (5, 70_001, 70_000, 1, b"z"),
    ])
