"""Phrases whose words belong together, from weighted automata of all phrases.

A count transducer reads a phrase word by word and ends with the number of times
that it occurs. Its states are the phrases' beginnings, so phrases share them, and
leaving it early gives the count of the beginning. Tasks build one from the sorted phrases
of each shard of text, cut it into ranges by the first two words, and send each
range away as arrays of labels and weights. A range's parts are united by summing
the weights of equal paths. The counts of a phrase's parts then come from composing
the relation of phrases to parts with the united transducers, which is a join on
the part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.hashing import BASE, mixed, texts, word_hashes
from tallyframe.llm.storage import saved

#: Words in a shard, and bytes of text whose phrases go to one range.
SHARD_WORDS, RANGE_BYTES = 1_000_000, 8_000_000
BREAK = b"\xff"

_TABLE = bytearray(range(256))
_TABLE[65:91] = range(97, 123)
for _c in b".,;:!?\n\x0b\x0c\r":
    _TABLE[_c] = BREAK[0]
_TABLE[9] = 32
_TABLE = bytes(_TABLE)


def words_and_breaks(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lower-cased, and ``BREAK`` where a
    punctuation mark or line break ends a phrase."""
    return [w for w in text.translate(_TABLE).replace(BREAK, b" \xff ").split(b" ") if w]


def _numbered(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's place, from 1, among the distinct ``words`` in byte order, and
    these."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    place = np.empty(len(order), dtype=np.int32)
    place[order.to_numpy()] = np.arange(1, len(order) + 1)
    return place[coded.indices.to_numpy()], coded.dictionary.take(order)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.zeros(len(keys[0]), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _sums(weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights, starts) if len(starts) else np.zeros(0, dtype=np.int64)


def _united(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``paths`` (columns of up to three labels, 0 after the last) in
    order, with the sums of their weights."""
    order = np.lexsort(paths[::-1])
    paths = paths[:, order]
    starts = _starts(*paths)
    return paths[:, starts], _sums(weights[order], starts)


def _transducer(words: list[bytes], after: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Labels, paths and weights for the phrases that begin in ``words``;
    ``after`` holds what follows. Paths with one label count a word, the others
    two words in a row and what comes next."""
    places, labels = _numbered(pa.array([*words, *after, BREAK, BREAK][: len(words) + 2], pa.binary()))
    # No text holds the byte of a break, so it sorts last.
    places[places == len(labels)] = 0
    paths = np.stack([places[:-2], places[1:-1], places[2:]])
    paths = paths[:, paths[0] > 0]
    paths[2, paths[1] == 0] = 0
    one = np.stack([paths[0], np.zeros_like(paths[0]), np.zeros_like(paths[0])])
    paths = np.concatenate([one, paths[:, paths[1] > 0]], axis=1)
    return labels.slice(0, len(labels) - 1), *_united(paths, np.ones(paths.shape[1], dtype=np.int64))


def _pieces(lang: str, words: list[bytes], after: list[bytes], ranges: int) -> pa.RecordBatch:
    """The transducer of a shard, a row for each range."""
    labels, paths, weights = _transducer(words, after)
    hashes = np.concatenate([np.zeros(1, dtype=np.uint64), word_hashes(b" ".join(labels.to_pylist()))])
    target = (mixed(hashes[paths[0]] * np.uint64(BASE) + hashes[paths[1]]) % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    target, paths, weights = target[order], paths[:, order], weights[order]
    starts = _starts(target)
    ends = np.append(starts, len(target))
    labels, own, local = labels.to_pylist(), [], [np.zeros((3, 0), dtype=np.int64)]
    for a, b in pairwise(ends.tolist()):
        used, at = np.unique(np.append(0, paths[:, a:b]), return_inverse=True)
        own.append(b" ".join([labels[i - 1] for i in used[1:].tolist()]))
        local.append(at[1:].reshape(3, -1))
    lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
    columns = [pa.array([lang] * len(starts), pa.string()), pa.array(target[starts]), pa.array(own, pa.binary())]
    columns += [lists(x, pa.int32()) for x in np.concatenate(local, axis=1)] + [lists(weights, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "range", "labels", "one", "two", "three", "weights"])


def _shards(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        total = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch.column("text")), strict=True):
                found = words_and_breaks(text)
                while len(found) > SHARD_WORDS:
                    yield _pieces(lang, found[:SHARD_WORDS], found[SHARD_WORDS : SHARD_WORDS + 2], ranges)
                    found = found[SHARD_WORDS:]
                waiting.setdefault(lang, []).extend([*found, BREAK])
                total += len(found) + 1
                if total >= SHARD_WORDS:
                    yield from (_pieces(k, v, [], ranges) for k, v in waiting.items())
                    waiting, total = {}, 0
        yield from (_pieces(k, v, [], ranges) for k, v in waiting.items())

    return run


def _unite(least: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        column = lambda name: group.column(name).combine_chunks()
        parts = [x.split(b" ") for x in column("labels").to_pylist()]
        places, labels = _numbered(pa.array(chain.from_iterable(parts), pa.binary()))
        places = np.append(np.int32(0), places)
        # Labels are numbered from 1 within each part of the range.
        sizes = np.array([len(x) for x in parts], dtype=np.int32)
        shift = np.repeat(np.cumsum(sizes) - sizes, pc.list_value_length(column("one")).to_numpy())
        paths = np.stack([column(x).flatten().to_numpy() for x in ("one", "two", "three")])
        paths, weights = _united(places[np.where(paths > 0, paths + shift, 0)], column("weights").flatten().to_numpy().astype(np.int64))
        single = paths[1] == 0
        rest, counts = paths[:, ~single], weights[~single]
        starts = _starts(rest[0], rest[1])
        two, both = rest[:2, starts], _sums(counts, starts)
        phrases, n = [b""], [int(weights[single].sum())]
        for ways, times in ((paths[:1, single], weights[single]), (two, both), (rest[:, rest[2] > 0], counts[rest[2] > 0])):
            often = times >= least
            words = [labels.take(pa.array(x - 1)).to_pylist() for x in ways[:, often]]
            phrases += map(b" ".join, zip(*words, strict=True))
            n += times[often].tolist()
        lang = pa.array([group.column("lang")[0].as_py()] * len(n), pa.string())
        return pa.table({"lang": lang, "phrase": pa.array(phrases, pa.binary()).cast(pa.string()), "n": pa.array(n, pa.int64())})

    return run


def phrase_counts(docs: DataFrame, least: int = 10) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: how often each phrase of one to three words
    occurs in ``docs`` (``text``, ``lang``), if ``least`` times or more, and for
    the empty phrase how many words there are. Languages without words have no rows.

    A-Z are lower-cased, blanks and tabs separate words, and ``.,;:!?`` and line
    breaks end phrases. Phrases may overlap. Texts without a language have ``und``;
    null texts hold nothing."""
    docs = docs.filter("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    paths = "lang string, range long, labels binary, one array<int>, two array<int>, three array<int>, weights array<int>"
    parts = docs.mapInArrow(_shards(size // RANGE_BYTES + 1), paths)
    counted = parts.groupBy("lang", "range").applyInArrow(_unite(least), "lang string, phrase string, n long")
    empty = F.col("phrase") == ""
    counted = saved(counted, "collocations")
    return counted.filter(~empty).union(counted.filter(empty).groupBy("lang", "phrase").agg(F.sum("n")))


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(counts: DataFrame, most: int = 2000, inside: int = 50) -> DataFrame:
    """The ``most`` best phrases of two or three words in each language, from
    ``phrase_counts``: ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its count),
    ``l`` and ``r`` (those of its two parts), ``n`` (all words of the language) and
    ``score``, a million times a * a / (l * r) rounded down.

    A phrase of three words has two cuts, and the one with the lower score counts.
    Two words are dropped if a phrase of three that holds them occurs at least
    ``inside`` percent as often. Of equal scores the more frequent phrase comes first, then
    the smaller in byte order."""
    words = F.split("phrase", " ")
    phrases = counts.filter("phrase <> ''").select("lang", "phrase", "n", words.alias("words"), F.size(words).alias("size"))
    longer = phrases.filter("size = 3").select("lang", F.col("n").alias("longer"), F.explode(F.array(_joined(F.col("words"), F.lit(1), F.lit(2)), _joined(F.col("words"), F.lit(2), F.lit(2)))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = phrases.filter("size > 1").join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < inside * F.col("n"), F.lit(True)))
    cut = free.withColumnRenamed("n", "a").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cut = cut.select("lang", "phrase", "a", "k", _joined(F.col("words"), F.lit(1), F.col("k")).alias("left"), _joined(F.col("words"), F.col("k") + 1, F.col("size")).alias("right"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    exact = lambda c: f"cast({c} as decimal(18,0))"
    score = F.expr(f"(1000000 * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # The best of each salt first, so that one task never ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = best.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    salted = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).filter(F.col("rank") <= most)
    ranked = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= most)
    totals = counts.filter("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
