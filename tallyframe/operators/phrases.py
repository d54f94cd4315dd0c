"""Phrase search over a text corpus with an index of word positions.

The index stores each place in the text with the words that follow there. Phrases of
up to five words are looked up whole, so that a place costs a few lookups at most,
however many phrases share a frequent pair such as "of the". Longer phrases are
looked up in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import words

# Shortest and longest phrases that a batch of searches holds.
SEARCHED_WORDS = (2, 5)


def _word_lists(lines: DataFrame) -> DataFrame:
    """``lines`` with their ``words``, computed once for all uses."""
    return lines.select("*", F.explode(F.array(words(F.col("value")))).alias("words"))


def place_index(lines: DataFrame) -> DataFrame:
    """Where words stand: ``onwards`` (up to five words from the place on, two at
    least, joined by single spaces), ``file_name``, ``line`` (a number for each row of
    ``lines``, so repeated lines stay apart) and ``position`` in the line. The numbers
    change from run to run, so the index must be stored before use."""
    numbered = _word_lists(lines.withColumn("line", F.monotonically_increasing_id()))
    onwards = F.transform("words", lambda _, i: F.array_join(F.slice("words", i + 1, SEARCHED_WORDS[1]), " "))
    return numbered.select("file_name", "line", F.posexplode(onwards).alias("position", "onwards")).where(F.contains("onwards", F.lit(" ")))


def file_lengths(lines: DataFrame) -> DataFrame:
    """``file_name`` and ``words``, the number of words in each file."""
    return _word_lists(lines).groupBy("file_name").agg(F.sum(F.size("words")).alias("words"))


def short_lines(lines: DataFrame) -> DataFrame:
    """``phrase``: the distinct lines of two to five words, their words joined by
    single spaces."""
    found = _word_lists(lines).where(F.size("words").between(*SEARCHED_WORDS))
    return found.select(F.array_join("words", " ").alias("phrase")).distinct()


def _parts_of(phrase: Column) -> Column:
    """Parts of up to five words that cover a phrase, and where each starts in it."""
    words, most = F.split(phrase, " "), SEARCHED_WORDS[1]
    last = F.greatest(F.size(words) - most, F.lit(0))
    starts = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(most)), F.array(last)))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.array_join(F.slice(words, i + 1, most), " ").alias("part")))


def phrase_places(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase, file_name, line, start`` for each occurrence of the ``phrases``
    (column ``phrase``, two words or more) in a stored ``place_index``."""
    parts = phrases.select("phrase", F.size(_parts_of(F.col("phrase"))).alias("wanted"), F.explode(_parts_of(F.col("phrase"))).alias("x"))
    parts = parts.select("phrase", "wanted", "x.*")
    # How many words the parts have that begin with a pair; other places are left out early.
    begun = parts.groupBy(F.substring_index("part", " ", 2).alias("pair")).agg(F.collect_set(F.size(F.split("part", " "))).alias("sizes"))
    near = index.withColumn("pair", F.substring_index("onwards", " ", 2)).join(begun, "pair")
    # Near the end of a line several sizes give the same words.
    runs = near.select("file_name", "line", "position", F.explode(F.expr("array_distinct(transform(sizes, n -> substring_index(onwards, ' ', n)))")).alias("part"))
    found = runs.join(parts, "part").select("phrase", "file_name", "line", (F.col("position") - F.col("at")).alias("start"), "wanted")
    place = ["phrase", "file_name", "line", "start"]
    if parts.where(F.col("wanted") > 1).isEmpty():
        return found.select(*place)
    return found.groupBy(*place, "wanted").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") == F.col("wanted")).select(*place)


def ranked_files(places: DataFrame, files: DataFrame) -> DataFrame:
    """The files of each phrase, best first: ``phrase, file_name, occurrences,
    score, rank``.

    A phrase counts more the fewer ``files`` hold it, and repeated occurrences add
    less and less, the slower the longer the file is for the corpus (BM25 with
    k1 = 1.2 and b = 0.75). Equal scores rank by file name."""
    hits = places.groupBy("phrase", "file_name").agg(F.count(F.lit(1)).alias("occurrences"))
    # Counted in a window: joining a second aggregation would look up all places twice.
    hits = hits.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("phrase")))
    count, mean = files.select(F.count(F.lit(1))).scalar(), files.select(F.avg("words")).scalar()
    f, n = F.col("occurrences"), F.col("holders")
    rarity = F.log(1 + (count - n + 0.5) / (n + 0.5))
    score = rarity * (2.2 * f) / (f + 0.3 + 0.9 * F.col("words") / mean)
    scored = hits.join(files, "file_name").select("phrase", "file_name", "occurrences", score.alias("score"))
    best = Window.partitionBy("phrase").orderBy(F.desc("score"), "file_name")
    return scored.withColumn("rank", F.row_number().over(best).cast("long"))
