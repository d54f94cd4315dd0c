"""Word counting: tokenising rules, report files and partition independence."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.text import words as line_words
from tallyframe.operators import phrases, words
from tallyframe.plans import text

# Edge cases: double spaces, tab, capitals, curly quotes (U+201C alone and
# inside tokens, U+201D kept), an empty line, form feed, straight quotes,
# no-break space and vertical tab (ordinary characters).
LINES = ["the cat  the\tThe", "“the cat” “", "", " a“b\fcat, \"q\" ", "x\u00a0y x\u000by"]

EXPECTED = [
    ("", 1), ('"q"', 1), ("The", 1), ("ab", 1), ("cat", 1), ("cat,", 1), ("cat”", 1), ("the", 3),
    ("x\u000by", 1), ("x\u00a0y", 1),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(v,) for v in LINES], "value string")


def test_word_count_rules(lines):
    got = sorted(tuple(r) for r in words.count_words(lines).collect())
    assert got == sorted(EXPECTED)


def test_word_count_schema(lines):
    assert words.count_words(lines).dtypes == [("word", "string"), ("word_count", "bigint")]


def test_repeated_lines_count_again(spark):
    df = spark.createDataFrame([("a b",), ("a b",), ("\r\n a",)], "value string")
    assert dict(words.count_words(df).collect()) == {"a": 3, "b": 2}


def test_counts_do_not_depend_on_partitioning(lines):
    a = sorted(words.count_words(lines.repartition(1)).collect())
    b = sorted(words.count_words(lines.repartition(7)).collect())
    assert a == b


def test_report_bytes_order_and_single_run_dir(spark, lines, scratch):
    path = os.path.join(scratch, "run-1")
    text.write_word_report(lines, path)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    content = b"".join(open(os.path.join(path, p), "rb").read() for p in parts).decode("utf-8")
    report = content.split("\n")[:-1]
    expected = sorted(EXPECTED, key=lambda wc: wc[0].encode("utf-8"))
    assert report == [f"{w}\t{c}" for w, c in expected]
    assert report[0] == "\t1" and report[1] == '"q"\t1'
    back = sorted(tuple(r) for r in text.read_word_report(spark, path).collect())
    assert back == sorted(EXPECTED)


def test_report_refuses_existing_path(lines, scratch):
    path = os.path.join(scratch, "run-1")
    text.write_word_report(lines, path)
    with pytest.raises(Exception):
        text.write_word_report(lines, path)


def test_report_from_text_files(spark, scratch):
    src = os.path.join(scratch, "corpus")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as f:
        f.write("the cat\r\nthe dog\rend\n")
    out = text.word_report_from_files(spark, src, os.path.join(scratch, "out"), run_id="r1")
    assert out.endswith("/r1")
    got = dict(text.read_word_report(spark, out).collect())
    assert got == {"the": 2, "cat": 1, "dog": 1, "end": 1}


def test_frequent_words_threshold(spark):
    # 1000 tokens: "a" 600, "b" 1 (exactly 0.1%), "c" 0 below it.
    rows = [("a " * 600,), ("b",)] + [(f"w{i}",) for i in range(399)]
    df = spark.createDataFrame(rows, "value string")
    got = dict(words.frequent_words(df).collect())
    assert got["a"] == 600.0 and got["b"] == 1.0
    assert len(got) == 401  # every word here is at least 1 of 1000 tokens

    more = spark.createDataFrame(rows + [("z",)], "value string")  # 1001 tokens: singletons fall below
    assert dict(words.frequent_words(more).collect()) == {"a": 600.0}


def test_distinct_word_estimate_close(spark):
    df = spark.range(20000).select(F.concat_ws(" ", F.col("id").cast("string"), F.lit("the")).alias("value"))
    est = words.estimate_distinct_words(df).first()[0]
    assert abs(est - 20001) / 20001 < 0.03


def test_words_of_a_line(spark, lines):
    got = [r[0] for r in lines.select(line_words(F.col("value"))).collect()]
    assert got[0] == ["the", "cat", "the", "The"]
    assert got[1] == ["the", "cat”", ""]
    assert got[2] == []


@pytest.mark.parametrize("parts", [1, 3])
def test_report_keeps_a_leading_byte_order_mark(spark, scratch, parts):
    words = ["\ufeffabc", "\ufeff", "\ufeff\ufeffx", "\uffeea"] + [f"\ufeff{i}" for i in range(50)]
    lines = spark.createDataFrame([(w,) for w in words], "value string").repartition(parts)
    text.write_word_report(lines, f"{scratch}/report")
    assert {(r.word, r.word_count) for r in text.read_word_report(spark, f"{scratch}/report").collect()} == {(w, 1) for w in words}


def test_phrases_that_share_frequent_pairs_cost_a_few_lookups_a_place(spark, scratch):
    # Each pair of a searched phrase is frequent, each phrase as a whole is rare.
    letters = "abcdefgh"
    rows = [(f"{x} of the {y}",) for x in letters for y in letters] * 3 + [("a of the b of the c of the",), ("“ “ a",)]
    lines = spark.createDataFrame(rows, "value string").withColumn("file_name", F.lit("f"))
    text.write_phrase_index(lines, f"{scratch}/index", f"{scratch}/files")
    index = spark.read.parquet(f"{scratch}/index")
    assert index.count() == 64 * 3 * 3 + 8 + 2
    searched = ["of the", "a of the b", "the b of", "a of the b of the c", "of the b of the c of the", "b of the a of the c", " ", "a of"]
    places = phrases.phrase_places(index, spark.createDataFrame([(x,) for x in searched], "phrase string"))
    found = dict(places.groupBy("phrase").count().collect())
    assert found == {"of the": 195, "a of the b": 4, "the b of": 1, "a of the b of the c": 1, "of the b of the c of the": 1, " ": 1, "a of": 25}
    short = phrases.phrase_places(index, phrases.short_lines(lines)).groupBy("phrase").count()
    assert dict(short.collect())["h of the h"] == 3


def test_files_of_a_phrase_are_ranked(spark, scratch):
    # Lines without a file name count as one more file with the phrase, but are not listed.
    rows = [("f", "a b"), ("f", "a b"), ("g", "x a b y z z z"), (None, "a b"), ("h", None), ("h", "c"), ("i", "a  b")]
    lines = spark.createDataFrame(rows, "file_name string, value string")
    text.write_phrase_index(lines, f"{scratch}/index", f"{scratch}/files")
    lengths = dict(spark.read.parquet(f"{scratch}/files").collect())
    mean = sum(lengths.values()) / len(lengths)
    score = lambda f, file: math.log(1 + (5 - 4 + 0.5) / (4 + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * lengths[file] / mean)
    expected = sorted((("a b", file, f, pytest.approx(score(f, file))) for file, f in (("f", 2), ("g", 1), ("i", 1))), key=lambda x: -score(x[2], x[1]))
    found = text.search_phrases(spark, phrases.short_lines(lines), f"{scratch}/index", f"{scratch}/files").where("phrase = 'a b'")
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(*x, k) for k, x in enumerate(expected, 1)]
