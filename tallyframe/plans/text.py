"""Jobs over the text corpus: word counts, estimates and the word report."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import phrases, words
from tallyframe.sources import keyed, reports, tables
from tallyframe.sources.locations import run_path


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, word_count`` over every line of ``text_lines``."""
    return words.count_words(tables.text_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row estimate of the number of distinct words (about 1% error)."""
    return words.estimate_distinct_words(tables.text_lines(spark, tables_dir))


def approx_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens, with their counts."""
    return words.frequent_words(tables.text_lines(spark, tables_dir))


def corpus_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files of each word of ``text_lines``, with frequency and weight."""
    return words.search_index(tables.text_lines(spark, tables_dir))


def write_phrase_index(lines: DataFrame, index_path: str, files_path: str) -> None:
    """Store what phrase searches need: all places with the words
    that follow, in the order of these words, and the length of each file."""
    keyed.write_keyed_table(phrases.place_index(lines), "onwards", index_path)
    keyed.write_table(phrases.file_lengths(lines), files_path)


def search_phrases(spark: SparkSession, searched: DataFrame, index_path: str, files_path: str) -> DataFrame:
    """The files of each ``phrase`` of ``searched``, best match first, from a
    stored index alone."""
    places = phrases.phrase_places(spark.read.parquet(index_path), searched)
    return phrases.ranked_files(places, spark.read.parquet(files_path))


def text_phrase_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A batch of searches over ``text_lines``: every line of two to five words,
    looked up in the whole corpus."""
    lines = tables.text_lines(spark, tables_dir)
    index = run_path(spark, "phrase_index")
    write_phrase_index(lines, index, f"{index}_files")
    return search_phrases(spark, phrases.short_lines(lines), index, f"{index}_files")


def write_word_report(lines: DataFrame, path: str) -> None:
    """Count the words of ``lines`` and write ``word<TAB>count`` lines to
    ``path`` ascending by the UTF-8 bytes of the word; fails if ``path``
    exists."""
    reports.write_report(words.count_words(lines), "word", "word_count", path)


def read_word_report(spark: SparkSession, path: str) -> DataFrame:
    """A written word report as ``word, word_count``."""
    return reports.read_report(spark, path, "word", "string", "word_count", "long")


def word_report_from_files(spark: SparkSession, input_path: str, output_root: str, run_id: str | None = None) -> str:
    """The flagship batch job: text files in, word report out.

    Scans every line of the files at ``input_path`` and writes the report to
    ``<output_root>/<run_id>`` (a fresh id when none is given). Returns the
    report's location.
    """
    path = f"{output_root.rstrip('/')}/{run_id or uuid.uuid4().hex}"
    write_word_report(tables.read_text_files(spark, input_path), path)
    return path


def word_count_report(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """Word report over ``text_lines``, written under the work folder in a
    run directory of its own, and read back."""
    path = run_path(spark, "word_count_report", run_id)
    write_word_report(tables.text_lines(spark, tables_dir), path)
    return read_word_report(spark, path)
