"""Packing against plain tokenizing; all texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyframe.llm import packing
from tallyframe.llm.packing import packed, sequences, shares


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, pieces, tokenizer_path: str, length: int) -> dict[int, int]:
    """Every id lies in one piece and sequences have no gaps. Returns the size of each sequence."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    expected = Counter(tuple([i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, *_ in rows)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc[p.doc_id].append((p.start, p.ids, p.tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    got = Counter({(i, *np.frombuffer(b"".join(x[1] for x in sorted(of)), "<u4").tolist()): 1 for i, of in by_doc.items()})
    assert got == expected
    for of in by_doc.values():
        assert {x[2] for x in of} == {sum(len(x[1]) // 4 for x in of)}
    for of in by_sequence.values():
        of.sort()
        assert [a for a, _ in of] == [sum(n for _, n in of[:k]) for k in range(len(of))]
    sizes = {i: sum(n for _, n in of) for i, of in by_sequence.items()}
    assert all(n <= length and not n & (n - 1) for n in sizes.values())
    return sizes


def test_packing_keeps_every_token_and_the_proportions(spark, tokenizer_path):
    rng = random.Random(4)
    words = ["Hello", "wörld", "don't", "x1y22", "日本語", "é", "...", "<|endoftext|>", " ", "\x1c", "ΣΑΣ", *("".join(rng.choices("abcdefg", k=6)) for _ in range(300))]
    text = lambda n: "".join(rng.choice(words) + rng.choice(" \n\t  ") for _ in range(n))
    rows = [(i, text(rng.randint(0, 300)), ["big", "big", "small", None][i % 4], 1, "x") for i in range(400)]
    rows += [(1000, None, "big", 1, "x"), (1001, "", "tiny", 1, "x"), (1002, text(40_000), "small", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start int, ids string").repartition(5)
    pieces = packed(docs, tokenizer_path, length=256, lane_tokens=20_000)
    got = pieces.collect()
    sizes = check(rows, got, tokenizer_path, 256)
    assert sum(n == 256 for n in sizes.values()) > 0.95 * len(sizes) - 60
    share = Counter()
    for p in got:
        share[p.source] += p.length
    whole = sum(share.values())
    for source, n in share.items():
        held = Counter()
        for p in got:
            held[p.sequence_id] += p.length * (p.source == source)
        assert all(abs(held[i] - 256 * n / whole) <= 3 for i, size in sizes.items() if size == 256)
    full = {r.sequence_id: r.input_ids for r in sequences(pieces).collect()}
    assert {i: len(x) for i, x in full.items()} == sizes


def test_odd_tables(spark, tokenizer_path):
    schema = "doc_id long, text string, source string"
    assert packed(spark.createDataFrame([], schema), tokenizer_path).count() == 0
    twice = packed(spark.createDataFrame([(1, "same", "a"), (1, "same", "a"), (None, "x", None)], schema), tokenizer_path).collect()
    assert sorted((p.doc_id or 0, p.length) for p in twice) == [(0, 2), (1, 2), (1, 2)]
    with pytest.raises(ValueError):
        packed(spark.createDataFrame([], schema), tokenizer_path, length=100)


@pytest.mark.parametrize("queued", [[7], [1, 1, 1], [1000, 3, 0, 1], list(range(60)), [5] * 300])
def test_shares_follow_the_queues(queued):
    queued = np.array(queued)
    given = list(shares(queued, 16))
    assert (sum(given) == queued).all() and [int(x.sum()) for x in given[:-1]] == [16] * (len(given) - 1)
    sent = np.cumsum(given, axis=0)
    due = np.minimum(np.arange(1, len(given) + 1) * 16, queued.sum())[:, None] * queued / queued.sum()
    assert np.abs(sent - due).max() < 2 and min(x.min() for x in given) >= 0


def test_new_words_of_many_texts_are_tokenized_together(tokenizer_path, monkeypatch):
    calls, merger = [], packing._merger

    def counted(definition):
        merge = merger(definition)
        return lambda words: calls.append(len(words)) or merge(words)

    monkeypatch.setattr(packing, "_merger", counted)
    with open(tokenizer_path, encoding="utf-8") as file:
        encode = packing.word_encoder.__wrapped__(file.read())
    calls.clear()
    texts = [f" {'ab' * i} Cd\n{'e' * i}f, " for i in range(1, 200)]
    plain = Tokenizer.from_file(tokenizer_path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in encode([x.encode() for x in texts])] == [x.ids for x in plain]
    assert len(calls) == 1
