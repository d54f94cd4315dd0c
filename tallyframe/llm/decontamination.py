"""Finding benchmark items inside training documents.

A window is a run of item words. A document holds the window only if it holds
its rarest word at the right place, so that word alone is joined: word counts
over all documents order each window's words by rarity, documents send the
places of words that are some window's rarest, with the words around them, and
the join partner's place in its window gives the bounds and the words to
compare exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.hashing import ALPHANUMERIC, runs_of, signed, texts, word_hashes
from tallyframe.llm.storage import saved

#: Size of the word filter that tasks hold, fixed whatever the benchmark's
#: size; a crowded filter only sends more rows to the exact join.
FILTER_BITS = 1 << 23


def word_filter(words: DataFrame) -> np.ndarray:
    """A flag for each of ``FILTER_BITS`` classes of word hashes: whether the
    column ``word`` holds one of the class. At most 131,072 rows reach the driver."""
    slot = F.col("word").bitwiseAND(FILTER_BITS - 1)
    bits = words.select(F.shiftright(slot, 6).alias("at"), F.expr(f"shiftleft(1L, CAST(word & 63 AS INT))").alias("bit"))
    rows = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).collect()
    packed = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    packed[[r["at"] for r in rows]] = [r["bits"] for r in rows]
    return np.unpackbits(packed.view(np.uint8), bitorder="little").astype(bool)


def _passes(words: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    return allowed[(words & np.uint64(FILTER_BITS - 1)).astype(np.int64)]


def _windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, windows, keys = [], [], []
            for item, text in zip(batch.column("item_id").to_pylist(), texts(batch.column("text")), strict=True):
                words = word_hashes(text, ALPHANUMERIC)
                n = min(size, len(words))
                for i in range(len(words) - n + 1 if n else 0):
                    items.append(item)
                    windows.append(signed(words[i : i + n]).tolist())
                keys += signed(runs_of(words, n)).tolist() if n else []
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(keys, pa.int64()), pa.array(windows, pa.list_(pa.int64()))], ["item_id", "window", "words"])

    return run


def _counts(allowed: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, dtype=np.uint64)]
            for text in texts(batch.column("text")):
                words = word_hashes(text, ALPHANUMERIC)
                found.append(words[_passes(words, allowed)])
            words, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(signed(words)), pa.array(n.astype(np.int64))], ["word", "n"])

    return run


def _places(size: int, allowed: np.ndarray):
    """For each document its number of words and, for each word that may be a
    window's rarest, the word, its place and the words up to ``size - 1`` away."""
    around = np.arange(1 - size, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ends, found, places, nearby = [], [0], [], [], []
            for text in texts(batch.column("text")):
                words = word_hashes(text, ALPHANUMERIC)
                at = np.flatnonzero(_passes(words, allowed))
                padded = np.concatenate([np.zeros(size - 1, np.uint64), words, np.zeros(size - 1, np.uint64)])
                counts.append(len(words))
                ends.append(ends[-1] + len(at))
                found.append(words[at])
                places.append(at)
                nearby.append(padded[at[:, None] + around + size - 1].ravel())
            flat = signed(np.concatenate([*nearby, np.zeros(0, np.uint64)]))
            near = pa.ListArray.from_arrays(np.arange(ends[-1] + 1, dtype=np.int32) * len(around), flat)
            rows = pa.StructArray.from_arrays([pa.array(signed(np.concatenate([*found, np.zeros(0, np.uint64)]))), pa.array(np.concatenate([*places, np.zeros(0, np.int64)])), near], ["word", "place", "near"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(np.array(ends, dtype=np.int32), rows)], ["doc_id", "text_hash", "n_words", "places"])

    return run


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``text_hash``, ``n_words``, ``n_hit`` (words inside a benchmark window),
    and ``items`` (the sorted ids, as text, of the items whose windows occur).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. Each ``window`` consecutive words of an item of ``benchmark``
    (``item_id``, ``text``) are a window; a shorter item is one window; an item
    without words has none. A null text has no words. A null item_id marks
    words but is not listed."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(_windows(window), "item_id string, window long, words array<long>")
    items = saved(items, "decontamination")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))

    distinct = items.select("window", "words").dropDuplicates(["window"])
    known = word_filter(items.select(F.explode("words").alias("word")))
    counts = docs.select("text").mapInArrow(_counts(known), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    ranked = distinct.select("*", F.posexplode("words").alias("offset", "word")).join(counts, "word")
    rarest = ranked.groupBy("window").agg(F.min(F.struct("n", "word", "offset")).alias("rarest"), F.first("words").alias("words"))
    rarest = saved(rarest.select("window", "words", "rarest.word", "rarest.offset"), "decontamination")

    found = docs.mapInArrow(_places(window, word_filter(rarest)), "doc_id long, text_hash long, n_words long, places array<struct<word:long,place:long,near:array<long>>>")
    found = saved(found, "decontamination")
    places = found.select("doc_id", "text_hash", "n_words", F.inline("places"))
    start, length = F.col("place") - F.col("offset"), F.size("words")
    hits = places.join(rarest, "word").filter((start >= 0) & (start + length <= F.col("n_words"))).filter(F.slice("near", F.lit(window) - F.col("offset"), length) == F.col("words"))
    hits = saved(hits.select("doc_id", "text_hash", "window", start.alias("start"), (start + length).alias("end")), "decontamination")

    doc = ["doc_id", "text_hash"]
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    add = lambda done, x: F.struct(F.greatest(done["end"], x["end"]).alias("end"), (done["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(done["end"], x["start"]))).alias("n"))
    words = hits.groupBy(*doc).agg(F.aggregate(spans, zero, add, lambda x: x["n"]).alias("n_hit"))
    named = hits.select(*doc, "window").distinct().join(items.select("window", "item_id").distinct(), "window")
    named = named.groupBy(*doc).agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    marks = words.join(named, [words.doc_id.eqNullSafe(named.doc_id), words.text_hash == named.text_hash]).select(words.doc_id.alias("hit_doc"), words.text_hash.alias("hit_hash"), "n_hit", "items")
    marks = saved(marks, "decontamination")
    out = found.join(marks, [found.doc_id.eqNullSafe(marks.hit_doc), found.text_hash == marks.hit_hash], "left")
    return out.select(*doc, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window."""
    bad = saved(contaminated_documents(docs, benchmark, window).filter("n_hit > 0").select(F.col("doc_id").alias("bad_doc"), F.col("text_hash").alias("bad_hash")).distinct(), "decontamination")
    return docs.join(bad, [docs.doc_id.eqNullSafe(bad.bad_doc), F.xxhash64(docs.text) == bad.bad_hash], "left_anti")
