"""Packing token sequences of one length with every source in its proportion.

Each source is a queue of documents. A window takes tokens from all queues by
deficit round-robin: a queue earns its share of the window, gives as many whole
tokens as it has earned, and what it is short of or over by is carried into the
next window. Documents are cut where a share ends, so windows have no padding.

The work is split into lanes of about ``LANE_TOKENS`` tokens. A lane begins where
round-robin over the whole corpus would be at that point, to the token, so
deficits carry over from lane to lane and no lane waits for another. A source
of any size is spread over all lanes.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm.hashing import texts
from tallyframe.llm.storage import saved

LANE_TOKENS = 1 << 20
#: Words whose ids a task remembers.
WORDS = 500_000
#: Texts whose words are looked up together.
TEXTS = 2_000
#: Between a letter or digit and an ASCII mark other than the apostrophe; İ becomes two characters in lower case, the second a mark.
_MARK = r"[!-&(-/:-@\[-`{-~]"
_EDGE = re.compile(rf"(?<=[^\W_İ])(?={_MARK})|(?<={_MARK})(?=[^\W_])")
ID_BYTES = 4


def _merger(definition: str) -> Callable[[list[str]], list[bytes]]:
    """The ids of words of lower-case letters by the merges of a byte-level
    tokenizer with word ends, without its slow preparation of texts. A zero
    byte stands for the end of a word."""
    model = json.loads(definition)["model"]
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    # The tokenizer writes these bytes as themselves and the others as characters from 256 on.
    byte_of = {chr(x): x for x in own} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(own)))}
    suffix = model["end_of_word_suffix"]

    def raw(token: str) -> bytes:
        return bytes(map(byte_of.get, token.removesuffix(suffix))) + b"\0" * token.endswith(suffix)

    merges = ["".join(x if isinstance(x, list) else x.split(" ")).replace(suffix, "") + suffix * (x[-1] if isinstance(x, list) else x).endswith(suffix) for x in model["merges"]]
    ends = [c + suffix for c in byte_of]
    ranks = {bytes([x]): x for x in range(256)} | {raw(token): 256 + i for i, token in enumerate([*ends, *merges])}
    ids = np.zeros(256 + len(ends) + len(merges), dtype="<u4")
    ids[[*map(byte_of.get, byte_of)]] = [model["vocab"][c] for c in byte_of]
    ids[256:] = [model["vocab"][token] for token in [*ends, *merges]]
    last = np.array([False] * 256 + [token.endswith(suffix) for token in [*ends, *merges]])
    encoding = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(words: list[str]) -> list[bytes]:
        found = np.array(encoding.encode_ordinary("\0".join([*words, ""])), dtype=np.int64)
        stops = ((np.flatnonzero(last[found]) + 1) * ID_BYTES).tolist()
        out = ids[found].tobytes()
        return [out[a:b] for a, b in pairwise([0, *stops])]

    return encode


def _plain(stem: str) -> bool:
    """Whether a stem is nothing but letters that the tokenizer leaves as they are."""
    return stem.isalpha() and (stem.isascii() or (stem == stem.lower() and unicodedata.is_normalized("NFC", stem)))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function from UTF-8 texts to their ids as little-endian 32-bit numbers,
    for a byte-level tokenizer with word ends in its JSON form.

    Tokenizing is slow and texts repeat words, so the different words of many texts
    are looked up together. New ones are cut into stems between letters and punctuation marks; stems of letters
    only go straight to the merges, all others through the tokenizer. It must
    drop case and blanks and cut texts in these places. Names of special tokens are
    ordinary text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    merge = _merger(definition)
    words: dict[str, bytes] = {}

    def add(new: list[str]) -> None:
        cut = {w: [w] if w.isalpha() else _EDGE.split(w) for w in new}
        stems = set(chain.from_iterable(cut.values()))
        plain = [x for x in stems if _plain(x)]
        other = list(stems.difference(plain))
        found = dict(zip(plain, merge(plain), strict=True))
        found.update((x, np.array(e.ids, dtype="<u4").tobytes()) for x, e in zip(other, tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True))
        words.update((w, found[xs[0]] if len(xs) == 1 else b"".join([found[x] for x in xs])) for w, xs in cut.items())

    def encode(batch: list[bytes]) -> list[bytes]:
        out = []
        for i in range(0, len(batch), TEXTS):
            if len(words) > WORDS:
                words.clear()
            own = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(batch[i : i + TEXTS], pa.large_string())))
            coded = own.values.dictionary_encode()
            different = coded.dictionary.to_pylist()
            if new := [w for w in different if w not in words]:
                add(new)
            # The ids of all words one after the other; texts are cut from them.
            ids = pa.array(map(words.__getitem__, different), pa.large_binary(), size=len(different)).take(coded.indices)
            _, ends, data = ids.buffers()
            stops = np.frombuffer(ends, dtype=np.int64)[own.offsets.to_numpy()].tolist()
            data = memoryview(data)
            out.extend(bytes(data[a:b]) for a, b in pairwise(stops))
        return out

    probe = "Ab (c)\n\td's, 12e. Wörter unbelievable"
    if encode([probe.encode()])[0] != np.array(tokenizer.encode(probe, add_special_tokens=False).ids, dtype="<u4").tobytes():
        raise ValueError("not a tokenizer of lower-case words with word ends")
    return encode


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """A row for each row of ``docs``: ``doc_id``, ``source``, ``ids`` (32-bit
    little-endian, ``end_id`` last), ``tokens``, and its place in the queue of its
    source: ``part`` and the tokens ``before`` it there."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, done = word_encoder(definition), {}
        part = TaskContext.get().partitionId()
        for batch in batches:
            ids = [x + end for x in encode(texts(batch.column("text")))]
            tokens, before = [len(x) // ID_BYTES for x in ids], []
            for source, n in zip(batch.column("source").to_pylist(), tokens, strict=True):
                before.append(done.get(source, 0))
                done[source] = before[-1] + n
            columns = [batch.column("doc_id"), batch.column("source"), pa.array(ids, pa.binary()), pa.array(tokens, pa.int64()), pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "ids", "tokens", "part", "before"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return docs.mapInArrow(run, "doc_id long, source string, ids binary, tokens long, part int, before long")


def shares(queued: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """How many tokens each queue gives to each window of ``length`` tokens until
    the ``queued`` ones are used up; the last window may be shorter."""
    left, total = queued.copy(), int(queued.sum())
    deficit = np.zeros(len(queued))
    for start in range(0, total, length):
        room = min(length, total - start)
        deficit += queued * (room / total)
        given = np.clip(np.floor(deficit), 0, left).astype(np.int64)
        over = int(given.sum()) - room
        # Rounding leaves a few tokens too few or many; the neediest queues give them first.
        order = np.argsort(given - deficit, kind="stable")
        while over:
            if over < 0:
                chosen = order[(given < left)[order]][:-over]
                given[chosen] += 1
            else:
                chosen = order[::-1][(given > 0)[order[::-1]]][:over]
                given[chosen] -= 1
            over = int(given.sum()) - room
        deficit -= given
        left -= given
        yield given


def _cuts(used: int, length: int) -> list[int]:
    """Where sequences end in a window with ``used`` tokens: full windows stay
    whole, shorter ones fall into powers of two, which need no padding."""
    return [length] if used == length else np.cumsum([1 << k for k in range(used.bit_length() - 1, -1, -1) if used >> k & 1]).tolist()


def _pack_lane(length: int):
    def run(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("source", "ascending"), ("place", "ascending")])
        sizes = lane.column("length").to_numpy()
        sources = lane.column("source").combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        first = np.flatnonzero(np.r_[True, sources[1:] != sources[:-1]])
        queued = np.add.reduceat(sizes, first)
        # Tokens of the lane in queue order; each cut is where a document or a share ends.
        starts = np.cumsum(sizes) - sizes
        at = starts[first].copy()
        row, begin, size, sequence, offset = [], [], [], [], []
        done = 0
        for given in shares(queued, length):
            ends = [0, *_cuts(int(given.sum()), length)]
            filled, k = 0, 0
            for q in np.flatnonzero(given).tolist():
                stop = int(at[q] + given[q])
                while at[q] < stop:
                    r = int(np.searchsorted(starts, at[q], "right")) - 1
                    while filled == ends[k + 1]:
                        k += 1
                    n = min(stop, int(starts[r] + sizes[r])) - int(at[q])
                    n = min(n, ends[k + 1] - filled)
                    row.append(r)
                    begin.append(int(at[q] - starts[r]))
                    size.append(n)
                    sequence.append(done + k)
                    offset.append(filled - ends[k])
                    at[q] += n
                    filled += n
            done += len(ends) - 1
        ids = lane.column("ids").to_pylist()
        pieces = lane.select(["lane", "doc_id", "source", "start", "tokens"]).take(pa.array(row, pa.int64())).combine_chunks()
        start = pieces.column("start").to_numpy() + np.array(begin, dtype=np.int64)
        columns = {
            "lane": pieces.column("lane"),
            "sequence": pa.array(sequence, pa.int64()),
            "offset": pa.array(offset, pa.int64()),
            "doc_id": pieces.column("doc_id"),
            "source": pieces.column("source"),
            "start": pa.array(start),
            "length": pa.array(size, pa.int64()),
            "tokens": pieces.column("tokens"),
            "ids": pa.array([ids[r][ID_BYTES * a : ID_BYTES * (a + n)] for r, a, n in zip(row, begin, size, strict=True)], pa.binary()),
        }
        return pa.table(columns)

    return run


def packed(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2, lane_tokens: int = LANE_TOKENS) -> DataFrame:
    """All ``docs`` (``doc_id``, ``source``, ``text``) as pieces of sequences of
    ``length`` tokens: ``sequence_id``, ``offset`` (of the piece in its sequence),
    ``doc_id``, ``source``, ``start`` (the document's tokens before the piece),
    ``length``, ``tokens`` (of the whole document) and ``ids`` (32-bit,
    little-endian). Each document ends with ``end_id``.

    Every window holds the sources in the proportions that they have in the
    corpus, to within a token or two; to change these, mix the sources first. A lane's last tokens
    become sequences whose lengths are powers of two, so nothing is padded.
    ``length`` must be a power of two. A null text is an empty one and leaves
    only the end mark. Documents without a source are a source of their own; repeated rows
    are packed each time."""
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    rows = saved(tokenized(docs, tokenizer_path, end_id), "packing")
    parts = saved(rows.groupBy("source", "part").agg(F.sum("tokens").alias("tokens")), "packing")
    queue = Window.partitionBy("source").orderBy("part")
    ahead = parts.select("source", "part", (F.sum("tokens").over(queue) - F.col("tokens")).alias("ahead"))
    totals = parts.groupBy("source").agg(F.sum("tokens").alias("total"))
    lanes = max(1, round((totals.agg(F.sum("total")).first()[0] or 0) / lane_tokens))
    placed = ahead.join(totals.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(F.col("source").alias("of"), F.col("part").alias("in_part"), "ahead", "total")
    placed = saved(placed, "packing")
    rows = rows.join(placed, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part"))).withColumn("place", F.col("ahead") + F.col("before"))

    # Lane b takes the tokens from b * total / lanes on, rounded down, from each source.
    def lane_of(token: str) -> str:
        return f"(cast(({token}) + 1 as decimal(20,0)) * {lanes} - 1) div cast(total as decimal(20,0))"

    begin = F.expr(f"cast(cast(lane as decimal(20,0)) * total div {lanes} as bigint)")
    end = F.expr(f"cast(cast(lane + 1 as decimal(20,0)) * total div {lanes} as bigint)")
    cut = rows.withColumn("lane", F.explode(F.expr(f"sequence({lane_of('place')}, {lane_of('place + tokens - 1')})")))
    cut = cut.withColumn("start", F.greatest(begin - F.col("place"), F.lit(0))).withColumn("length", F.least(end - F.col("place"), "tokens") - F.col("start"))
    ids = F.substring("ids", (F.col("start") * ID_BYTES + 1).cast("int"), (F.col("length") * ID_BYTES).cast("int"))
    cut = cut.select("lane", "doc_id", "source", "place", "start", "length", "tokens", ids.alias("ids"))
    pieces = cut.groupBy("lane").applyInArrow(_pack_lane(length), "lane long, sequence long, offset long, doc_id long, source string, start long, length long, tokens long, ids binary")
    # A lane has fewer sequences than tokens.
    number = F.col("lane") * (2 * lane_tokens + length) + F.col("sequence")
    return pieces.select(number.alias("sequence_id"), "offset", "doc_id", "source", "start", "length", "tokens", "ids")


def sequences(pieces: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id`` and ``input_ids``."""
    joined = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(b"".join(p["ids"] for p in x), dtype="<u4").astype(np.int32) for x in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("sequence_id"), pa.array(ids, pa.list_(pa.int32()))], ["sequence_id", "input_ids"])

    return joined.mapInArrow(run, "sequence_id long, input_ids array<int>")
