"""Removing byte strings that occur more than once in a corpus.

The strings are found by prefix doubling: places in the text get a name for the
string that starts there, names are sorted over the whole corpus, places whose
name is unique drop out, and the rest get the name of a string twice as long.
The first round, at half the length, needs only anchors: of any ``length``
bytes, the place with the least hash in the first half stands for the whole
string, wherever it occurs. Where all texts that share an anchor also agree on
every string that the anchor stands for, those strings repeat and are settled.
The second round covers all other places whose anchor repeats.

Names are 64-bit hashes. Each text sends them in ranges of hash values, and the
answer to each range is a bit for each name sent, so places are never moved.
Answers travel in bundles, one for each range and home, a home being a share of
the texts by their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.hashing import mixed, running_sums, substrings
from tallyframe.llm.storage import saved

#: Names in one range, on average.
RANGE_NAMES = 3_000_000
_GRAM = 8
_LOW = np.uint64(32)
_SENT = "part int, hashes binary, counts binary, names binary, contexts binary"
_BUNDLE = "home int, part int, texts array<struct<hash:binary,again:binary,unsettled:binary>>"
#: Names that a task gathers before it sends them.
_SEND_AT = 500_000


class Names(NamedTuple):
    """What a text sends in a round. Places that share a name but not a
    context have to be looked at again."""

    at: np.ndarray
    names: np.ndarray
    contexts: np.ndarray


def anchors(sums: np.ndarray, length: int) -> np.ndarray:
    """For each ``length``-byte string of a text with these ``running_sums``,
    the place of the least hash in its first half, the leftmost of equals. It
    depends on the string alone and never moves back from one string to the
    next."""
    half = length - length // 2 + 1
    hashes = substrings(sums, min(_GRAM, length // 2))
    n = len(sums) - length
    # The place in the low bits settles ties and is what remains of the minimum.
    least = (hashes >> _LOW << _LOW) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= half:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[half - size : half - size + n])
    return (least & np.uint64(2**32 - 1)).astype(np.int64)


def anchor_names(sums: np.ndarray, length: int) -> Names:
    """The anchors, named by the half-length strings there; the context is
    made of all the strings that an anchor stands for."""
    of = anchors(sums, length)
    first = _run_starts(of)
    last = np.append(first[1:], len(of)) - 1
    at = of[first]
    opening, closing = np.split(substrings(sums, length, np.append(first, last)), 2)
    context = mixed(opening ^ mixed(closing + (at - first).astype(np.uint64) * np.uint64(length + 1) + (last - first).astype(np.uint64)))
    return Names(at, substrings(sums, length // 2, at), (context >> _LOW).astype(np.uint32))


def _ranges_of(names: np.ndarray, ranges: int) -> np.ndarray:
    """The range of hash values that each name is in."""
    return ((names >> _LOW) * np.uint64(ranges) >> _LOW).astype(np.int32)


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of runs of these ``sizes``, one run after the other."""
    places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    places += np.arange(len(places))
    return places


def _marked(names: np.ndarray, ranges: int, answers: pa.StructArray | None, *fields: str) -> np.ndarray:
    """For each of the ``fields`` of the answers, a flag for each name."""
    out = np.zeros((len(fields), len(names)), dtype=bool)
    if answers is None:
        return out
    part = _ranges_of(names, ranges)
    order = np.argsort(part, kind="stable")
    first, end = (np.searchsorted(part, answers.field("part").to_numpy(), side, order) for side in ("left", "right"))
    del part  # a long text has many names
    sizes = end - first
    room = (sizes + 7) // 8 * 8  # an answer fills whole bytes
    own, bits = order[_places(first, sizes)], _places(np.cumsum(room) - room, sizes)
    for flags, field in zip(out, fields, strict=True):
        told = b"".join(answers.field(field).to_pylist())
        flags[own] = np.unpackbits(np.frombuffer(told, dtype=np.uint8))[bits]
    return out


def _second_round(sums: np.ndarray, length: int, ranges: int, answers: pa.StructArray | None) -> tuple[np.ndarray, Names]:
    """The places of strings that the first round settled as repeated, and the
    names of those it left open."""
    at = anchors(sums, length)
    first, strings = _run_starts(at), len(at)
    told = _marked(substrings(sums, length // 2, at[first]), ranges, answers, "again", "unsettled")
    again, unsettled = np.repeat(told, np.diff(first, append=strings), axis=1)
    at = np.flatnonzero(unsettled)
    return np.flatnonzero(again & ~unsettled), Names(at, substrings(sums, length, at), np.zeros(0, np.uint32))


def _pieces(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of ``values`` from each start to the next."""
    return pa.array([x.tobytes() for x in np.split(values, starts[1:])], pa.binary())


class _Outbox:
    """Names of several texts on their way to their ranges."""

    def __init__(self) -> None:
        self.size, self.keys, self.names, self.contexts = 0, [], [], []

    def add(self, key: bytes, found: Names) -> None:
        self.keys.append(key)
        self.names.append(found.names)
        self.contexts.append(found.contexts)
        self.size += len(found.names)

    def rows(self, ranges: int) -> pa.RecordBatch:
        """For each range the hashes of the texts with names there, the number
        of names of each, and the names and contexts."""
        sizes = [len(x) for x in self.names]
        names, contexts = np.concatenate(self.names), np.concatenate(self.contexts)
        self.names, self.contexts = [], []
        part = _ranges_of(names, ranges)
        order = np.argsort(part, kind="stable")
        part, text = part[order], np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
        own = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (text[1:] != text[:-1])))
        part, text = part[own], text[own]
        first = _run_starts(part)
        hashes = np.frombuffer(b"".join(self.keys), dtype="V32")[text]
        columns = [
            pa.array(part[first]),
            _pieces(hashes, first),
            _pieces(np.diff(own, append=len(names)).astype(np.int32), first),
            _pieces(names[order], own[first]),
            _pieces(contexts[order] if len(contexts) else contexts, own[first]),
        ]
        return pa.RecordBatch.from_arrays(columns, ["part", "hashes", "counts", "names", "contexts"])


def _send(ranges: int, name: Callable[[np.ndarray, pa.StructArray | None], Names]):
    """Names by range; a text met again before they are sent is skipped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        box, seen = _Outbox(), set()
        for batch in batches:
            for text, answers in zip(batch.column("text").to_pylist(), batch.column("answers"), strict=True):
                data = text.encode()
                if (key := hashlib.sha256(data).digest()) not in seen:
                    seen.add(key)
                    box.add(key, name(running_sums(np.frombuffer(data, dtype=np.uint8)), answers.values))
                if box.size >= _SEND_AT:
                    yield box.rows(ranges)
                    box, seen = _Outbox(), set()
        if box.size:
            yield box.rows(ranges)

    return run


def _answer(homes: int):
    """For each text of a range, which of its names occur again in the range,
    and which of them do so with another context; texts in bundles by home."""

    def run(group: pa.Table) -> pa.Table:
        found = sorted((int.from_bytes(key[:8]) % homes, key, again, unsettled) for key, again, unsettled in _repeats(group))
        home = np.array([x[0] for x in found], dtype=np.int32)
        starts = _run_starts(home)
        told = pa.StructArray.from_arrays([pa.array([x[k] for x in found], pa.binary()) for k in (1, 2, 3)], ["hash", "again", "unsettled"])
        part = pa.array([group.column("part")[0].as_py()] * len(starts), pa.int32())
        return pa.table({"home": home[starts], "part": part, "texts": _lists(starts, told)})

    return run


def _run_starts(x: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, x[1:] != x[:-1])) if len(x) else np.zeros(0, dtype=np.int64)


def _lists(starts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), values)


def _repeats(group: pa.Table) -> list[tuple[bytes, bytes, bytes]]:
    """The texts of a range that hold a repeated name: hash and the two bits of
    each name."""
    hashes = b"".join(group.column("hashes").to_pylist())
    keys = [hashes[i : i + 32] for i in range(0, len(hashes), 32)]
    sizes = np.frombuffer(b"".join(group.column("counts").to_pylist()), dtype=np.int32)
    names = np.frombuffer(b"".join(group.column("names").to_pylist()), dtype=np.uint64)
    contexts = np.frombuffer(b"".join(group.column("contexts").to_pylist()), dtype=np.uint32)
    once = {key: i for i, key in enumerate(keys)}
    if len(once) < len(keys):  # a text that several tasks have sent
        chosen = np.zeros(len(keys), dtype=bool)
        chosen[list(once.values())] = True
        kept = np.repeat(chosen, sizes)
        keys, sizes, names = [k for k, own in zip(keys, chosen, strict=True) if own], sizes[chosen], names[kept]
        contexts = contexts[kept] if len(contexts) else contexts
    order = np.argsort(names, kind="stable")
    starts = _run_starts(names[order])
    counts = np.diff(np.append(starts, len(names)))
    again, unsettled = np.zeros(len(names), dtype=bool), np.zeros(len(names), dtype=bool)
    again[order] = np.repeat(counts > 1, counts)
    if len(contexts):
        ranked = contexts[order]
        unsettled[order] = np.repeat(np.minimum.reduceat(ranked, starts) != np.maximum.reduceat(ranked, starts), counts)
    ends = np.cumsum(sizes)
    holders = np.flatnonzero(np.logical_or.reduceat(again, ends - sizes))
    own = [(keys[i], slice(ends[i] - sizes[i], ends[i])) for i in holders]
    return [(key, np.packbits(again[x]).tobytes(), np.packbits(unsettled[x]).tobytes()) for key, x in own]


def _gather(group: pa.Table) -> pa.Table:
    """The bundles of a home as one row for each text."""
    bundles = group.column("texts").combine_chunks()
    hashes, again, unsettled = bundles.flatten().flatten()
    part = group.column("part").combine_chunks().take(pc.list_parent_indices(bundles))
    order = pc.array_sort_indices(hashes)
    hashes = hashes.take(order)
    starts = np.flatnonzero(np.append(True, pc.not_equal(hashes[1:], hashes[:-1]).to_numpy(zero_copy_only=False)))
    told = pa.StructArray.from_arrays([x.take(order) for x in (part, again, unsettled)], ["part", "again", "unsettled"])
    return pa.table({"hash": hashes.take(pa.array(starts)), "answers": _lists(starts, told)})


def _answers(sent: DataFrame, ranges: int) -> DataFrame:
    """For each text with a repeated name, the answers to all its ranges. There
    are as many homes as ranges, so both kinds of group stay bounded."""
    bundles = sent.groupBy("part").applyInArrow(_answer(ranges), _BUNDLE)
    answers = bundles.groupBy("home").applyInArrow(_gather, "hash binary, answers array<struct<part:int,again:binary,unsettled:binary>>")
    return saved(answers, "repeated_passages")


def covered(at: np.ndarray, length: int, n: int) -> np.ndarray:
    """A flag for each of ``n`` bytes: whether a string of ``length`` bytes
    from one of the places ``at`` covers it."""
    steps = np.zeros(n + 1, dtype=np.int64)
    steps[at] += 1
    steps[at + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def _cut(length: int, first_ranges: int, ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, first, second in zip(*(batch.column(c) for c in ("hash", "text", "answers", "last")), strict=True):
                data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                settled, rest = _second_round(running_sums(data), length, first_ranges, first.values)
                at = np.concatenate([settled, rest.at[_marked(rest.names, ranges, second.values, "again")[0]]])
                gone = covered(at, length, len(data))
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((key.as_py(), int(gone.sum()), spans, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.binary(), pa.int64(), pa.int64(), pa.binary()))], ["hash", "n_removed", "n_spans", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept``
    (the bytes that remain) and ``kept_sha256`` (their SHA-256 in hex).

    A byte goes if a string of ``length`` bytes that covers it also starts at
    any other place, in the same text or another; overlaps count, and strings
    never cross texts. Everything is judged on the input, so no copy of a
    repeated passage stays. A null text is an empty one. A cut may fall inside
    a character, so ``kept`` is binary."""
    whole = F.coalesce(docs.text, F.lit(""))
    docs = docs.select("doc_id", whole.alias("text"), F.octet_length(whole).cast("long").alias("n_bytes"), F.sha2(whole, 256).alias("digest"))
    long = docs.filter(F.col("n_bytes") >= length)

    sizes = long.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("n_bytes").alias("size"))
    sizes = saved(sizes.select(F.unhex("digest").alias("hash"), "first", "copies", "size"), "repeated_passages")
    first_ranges = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // (length // 4) // RANGE_NAMES
    no_answers = F.lit(None).cast("array<struct<part:int,again:binary,unsettled:binary>>").alias("answers")
    first = _answers(long.select("text", no_answers).mapInArrow(_send(first_ranges, lambda data, _: anchor_names(data, length)), _SENT), first_ranges)

    chosen = sizes.join(first, "hash")
    same = [long["doc_id"].eqNullSafe(chosen["first"]), F.unhex(long["digest"]) == chosen["hash"]]
    left = saved(long.join(chosen, same).select("hash", "text", "answers").dropDuplicates(["hash"]), "repeated_passages")
    ranges = 1 + (left.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_NAMES
    second = _answers(left.mapInArrow(_send(ranges, lambda data, answers: _second_round(data, length, first_ranges, answers)[1]), _SENT), ranges)
    cut = left.join(second.withColumnRenamed("answers", "last"), "hash", "left").mapInArrow(_cut(length, first_ranges, ranges), "hash binary, n_removed long, n_spans long, kept binary")

    copied = F.col("copies") > 1
    result = sizes.join(cut, "hash", "left").filter(copied | (F.col("n_removed") > 0)).select(
        F.lower(F.hex("hash")).alias("digest"),
        F.when(copied, F.col("size")).otherwise(F.col("n_removed")).alias("removed"),
        F.when(copied, F.lit(1)).otherwise(F.col("n_spans")).cast("long").alias("spans"),
        F.when(copied, F.lit(b"")).otherwise(F.col("kept")).alias("rest"),
    )
    result = saved(result.withColumn("rest_sha256", F.sha2("rest", 256)), "repeated_passages")
    out = docs.join(result, "digest", "left")
    return out.select(
        "doc_id",
        "n_bytes",
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("rest", F.encode("text", "UTF-8")).alias("kept"),
        F.coalesce("rest_sha256", "digest").alias("kept_sha256"),
    )
