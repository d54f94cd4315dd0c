"""Near-duplicate documents by a multi-index join of short MinHash signatures.

A document is the set of its word shingles. Its signature holds ``CHUNKS`` x
``PER_CHUNK`` MinHash values of 16 bits. Two signatures that differ in fewer
than ``2 * CHUNKS`` values have, by the pigeonhole principle, a chunk with at
most one difference, so they share one of the keys made by leaving out each
value of each chunk in turn. Documents that share a key are compared on their
full shingle sets. At the least similarity of 0.8 a pair shares no key about
once in a million.

Equal sets are joined first and compared once. All documents under one key are
compared with each other through the key's smallest document, their leader: a
family is all that met it under any key. Large families are cut into blocks, and
each block is compared with the leader and within itself. Only documents that
are not connected with their leader by then are compared with the other blocks
too, so a family of near copies costs no more than its size, and no task holds
more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.components import components
from tallyframe.llm.hashing import mixed, runs_of, signed, texts, word_hashes
from tallyframe.llm.storage import saved

CHUNKS, PER_CHUNK = 8, 4
#: Bytes of text in a block of a family.
BLOCK_BYTES = 2_000_000
_SEEDS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, CHUNKS * PER_CHUNK, dtype=np.uint64) | np.uint64(1)


def shingles(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of ``size``-word shingles; a shorter text is
    one shingle, a text without words has none."""
    words = word_hashes(text)
    return np.unique(runs_of(words, min(size, len(words)))) if len(words) else words


def signature_keys(found: np.ndarray) -> np.ndarray:
    """The keys under which a shingle set is looked up."""
    values = np.empty(len(_SEEDS), dtype=np.uint64)
    for i, seed in enumerate(_SEEDS):
        values[i] = ((found ^ (found >> np.uint64(33))) * seed).min()
    values = (mixed(values) & np.uint64(0xFFFF)).reshape(CHUNKS, PER_CHUNK)
    keys = []
    for left_out in range(PER_CHUNK):
        rest = np.delete(values, left_out, axis=1)
        packed = (rest[:, 0] << np.uint64(32)) | (rest[:, 1] << np.uint64(16)) | rest[:, 2]
        keys.append(packed | (np.arange(CHUNKS, dtype=np.uint64) * np.uint64(PER_CHUNK) + np.uint64(left_out)) << np.uint64(48))
    return np.concatenate(keys)


def _linked(sets: list[np.ndarray], asked: list[int], similarity: float) -> list[int]:
    """For each set the smallest index that it reaches over links of the sets at
    ``asked``. If these are all sets, those linked with the first one need no
    comparison of their own, since whatever else is like them is asked as well."""
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    root = np.arange(len(sets))

    def like(i: int) -> np.ndarray:
        lo, hi = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
        n = hi - lo
        at = np.arange(n.sum()) + np.repeat(lo - np.cumsum(n) + n, n)
        common = np.bincount(owners[at], minlength=len(sets))
        return np.flatnonzero(common >= similarity * (sizes[i] + sizes - common) - 1e-9)

    def join(found: np.ndarray) -> None:
        roots = np.unique(root[found])
        root[np.isin(root, roots)] = roots[0]

    join(near := like(asked[0]))
    for i in np.setdiff1d(asked, near if len(asked) == len(sets) else asked[:1]):
        join(like(i))
    return root.tolist()


def _features(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, one, two, keys = [], [], [], []
            for text in texts(batch.column("text")):
                found = shingles(text, size)
                n.append(len(found))
                one.append(int(signed(mixed(found).sum(keepdims=True))[0]))
                two.append(int(signed(mixed(found ^ np.uint64(0x5DEECE66D)).sum(keepdims=True))[0]))
                keys.append(signed(signature_keys(found)) if len(found) else [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_one", "set_two", "keys"])

    return run


def _compare(size: int, similarity: float):
    def run(group: pa.Table) -> pa.Table:
        docs = group.column("doc").to_pylist()
        sets = [shingles(x, size) for x in texts(group.column("text").combine_chunks())]
        asked = [i for i, x in enumerate(group.column("asked").to_pylist()) if x]
        root = _linked(sets, sorted(asked, key=docs.__getitem__), similarity)
        pairs = [(docs[i], docs[r]) for i, r in enumerate(root) if i != r]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return run


def _blocks(members: DataFrame, name: str) -> DataFrame:
    """How many blocks the texts of each leader's ``members`` fill."""
    return saved(members.groupBy("leader").agg(F.ceil(F.sum("size") / BLOCK_BYTES).cast("int").alias(name)), "near_duplicates")


def _block(blocks: str) -> Column:
    """The block of a document among ``blocks``."""
    return F.pmod(F.xxhash64("doc"), F.col(blocks)).cast("int")


def _every(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reached over links,
    itself included) and ``kept`` (whether that is the document itself).

    Two documents are linked if their shingle sets overlap by at least
    ``similarity`` (Jaccard). Texts that are null or hold no words have no
    shingles and no links. Rows that repeat a doc_id count as one document for
    links. A null doc_id gets no component and is kept."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.mapInArrow(_features(shingle_words), "doc_id long, n_shingles long, set_one long, set_two long, keys array<long>")
    found = saved(found, "near_duplicates")
    same = ["n_shingles", "set_one", "set_two"]
    usable = found.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(usable.groupBy(*same).agg(F.min("doc_id").alias("doc")), "near_duplicates")

    distinct = usable.select(F.col("doc_id").alias("doc"), *same, "keys").join(classes, ["doc", *same], "left_semi")
    keyed = distinct.select("doc", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc").alias("leader"), F.max("doc").alias("last")).filter("leader < last")
    shared = saved(shared.select("key", "leader"), "near_duplicates")
    met = saved(keyed.join(shared, "key").select("leader", "doc").distinct(), "near_duplicates")

    # A hash join on the small side leaves the texts unsorted.
    wanted = met.select("doc").distinct().hint("shuffle_hash")
    text = saved(docs.join(wanted, docs.doc_id == wanted.doc).select("doc", "text", F.octet_length("text").alias("size")).dropDuplicates(["doc"]), "near_duplicates")
    text_of = text.select("doc", "text")
    members = saved(met.join(text.select("doc", "size"), "doc"), "near_duplicates")
    members = members.join(_blocks(members, "blocks"), "leader")
    compare = _compare(shingle_words, similarity)
    at = F.when(F.col("doc") == F.col("leader"), _every("blocks")).otherwise(F.array(_block("blocks")))
    placed = members.select("leader", "doc", F.lit(True).alias("asked"), F.explode(at).alias("block"))
    links = placed.join(text_of, "doc").groupBy("leader", "block").applyInArrow(compare, "a long, b long")
    reached = components(links)

    apart = members.filter("blocks > 1").join(reached.toDF("doc", "own"), "doc", "left").join(reached.toDF("leader", "its"), "leader", "left")
    apart = apart.filter(F.coalesce("own", "doc") != F.coalesce("its", "leader"))
    apart = saved(apart.select("leader", "doc", "size", "blocks"), "near_duplicates")
    if not apart.isEmpty():
        parts = _blocks(apart, "parts")
        asking = apart.join(parts, "leader").select("leader", "doc", F.lit(True).alias("asked"), _block("parts").alias("part"), F.explode(_every("blocks")).alias("block"))
        others = members.join(parts, "leader").select("leader", "doc", F.lit(False).alias("asked"), F.explode(_every("parts")).alias("part"), _block("blocks").alias("block"))
        more = asking.union(others.select(asking.columns)).join(text_of, "doc").groupBy("leader", "part", "block").applyInArrow(compare, "a long, b long")
        reached = components(reached.toDF("a", "b").union(more))
    reached = reached.withColumnRenamed("node", "doc")
    labelled = saved(classes.join(reached, "doc", "left").select(*same, F.coalesce("component", "doc").alias("component")), "near_duplicates")
    out = found.drop("keys").join(labelled, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group of near
    duplicates does, the one with the smallest doc_id."""
    found = near_duplicates(docs, shingle_words, similarity)
    dropped = saved(found.filter("NOT kept").select("doc_id").distinct(), "near_duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
