"""From raw documents to a training corpus.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it left and the folder of tables, and returns documents. Every
step's result is written before the next one reads it, so a failed run can
start again from the last finished step. The tables that a step makes on its way
are deleted once its result is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.boilerplate import without_boilerplate
from tallyframe.llm.decontamination import without_contaminated
from tallyframe.llm.line_quality import good_documents
from tallyframe.llm.near_duplicates import without_near_duplicates
from tallyframe.llm.source_mixing import mix_sources
from tallyframe.llm.storage import saved, temporary_tables


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops short, repetitive and depleted documents."""
    return good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts the lines that repeat across a source out of its documents."""
    return without_boilerplate(docs).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return without_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents so that all sources weigh the same, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training corpus made of the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        with temporary_tables(spark):
            docs = saved(stage(spark, docs, tables_dir), "corpus_pipeline", lasting=True)
    return docs
