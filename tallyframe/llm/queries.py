"""The corpus operations with production settings over a folder of tables.

Each function takes the session and the folder and returns a row for each
document, capture or training sample."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.boilerplate import without_boilerplate
from tallyframe.llm.collocations import collocations, phrase_counts
from tallyframe.llm.decontamination import contaminated_documents
from tallyframe.llm.near_duplicates import near_duplicates
from tallyframe.llm.packing import packed
from tallyframe.llm.personal_data import personal_data
from tallyframe.llm.perspectives import rotate_perspectives
from tallyframe.llm.repeated_passages import remove_repeated_passages
from tallyframe.llm.source_mixing import mix_sources
from tallyframe.llm.toxicity import toxicity_scores, train
from tallyframe.llm.whitening import fit_whitening, whitened, whole_entries


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, similarity=0.8)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the lines that repeat across their source."""
    return without_boilerplate(_table(spark, tables_dir, "documents"))


def repeated_passage_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is passages of 200 bytes found elsewhere too."""
    return remove_repeated_passages(_table(spark, tables_dir, "documents"), length=200).drop("kept")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document. A fifth of the documents, chosen by
    the CRC-32 of their id, is held out from training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores = toxicity_scores(docs, train(docs, labels.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is ten-word windows of benchmark items."""
    found = contaminated_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=10)
    listed = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), listed.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A corpus of the same size in which all sources weigh the same."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dialogue, once from the view of each participant."""
    return rotate_perspectives(_table(spark, tables_dir, "conversations"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data(_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda x: x["base"])
    count = lambda kind: F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 directions in which embeddings vary most."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", whole_entries(F.col("embedding")).alias("x"))
    fit = fit_whitening(vectors, components=16)
    placed = whitened(vectors, fit).select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.get(F.array(*map(F.lit, fit.explained.tolist() if fit else [])).cast("array<double>"), F.col("at"))
    return placed.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(fit.error if fit else 0.0).alias("identity_error"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, a row for each piece.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packed(_table(spark, tables_dir, "documents"), tokenizer, length=4096, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("tokens").alias("doc_tokens"), "sequence_id", "offset", "source")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most characteristic phrases of each language."""
    return collocations(phrase_counts(_table(spark, tables_dir, "documents"), least=10), most=2000)
