"""Physical plans: one shuffle per aggregation, no Python evaluation,
projections reaching the Parquet scan, and broadcast merges that leave the
stored table unshuffled."""

from __future__ import annotations

import contextlib
import io
import re

from tallyframe.operators import phrases, upsert
from tallyframe.operators.flights import file_delay_totals
from tallyframe.plans import flights, pageviews, text
from tallyframe.streaming import visits

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def shuffles(text_plan: str) -> int:
    """Exchanges in a plan."""
    return len(re.findall(r"^\(\d+\) Exchange\n", text_plan, flags=re.M))


def test_single_shuffle_aggregations(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    for job in (
        text.word_count,
        flights.departure_delay_totals,
        flights.arrival_delay_averages,
        flights.flight_delay_summary,
        flights.approx_dep_delay_quantiles,
        pageviews.page_views_by_hour,
        pageviews.page_views_by_hour_shanghai,
        pageviews.approx_distinct_users_by_hour,
    ):
        p = plan(job(spark, tables_dir))
        assert shuffles(p) == 1, job.__name__
        assert not any(node in p for node in PYTHON_NODES), job.__name__


def test_scans_read_only_needed_columns(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    p = plan(pageviews.page_views_by_hour(spark, tables_dir))
    assert "ReadSchema: struct<row_key:binary>" in p
    p = plan(flights.departure_delay_totals(spark, tables_dir))
    read = re.search(r"ReadSchema: (struct<.*>)", p).group(1)
    assert read in ("struct<value:string>", "struct<file_name:string,line_offset:bigint,value:string>")
    p = plan(pageviews.events_to_hourly_views(spark, tables_dir))
    assert "ReadSchema: struct<user_id:string,ts_ms:bigint>" in p
    p = plan(pageviews.page_views_by_hour_drop_bad_keys(spark, tables_dir))
    assert "ReadSchema: struct<row_key:binary>" in p


def test_upsert_reads_and_shuffles_the_stored_table_once(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.01/page_view_rows.parquet")
    updates = spark.createDataFrame([(b"k", "User 1", "/page/1")], "row_key binary, user_id string, page string")
    p = plan(upsert.merge_latest(stored, updates, "row_key", ["user_id", "page"]))
    assert "Join" not in p and p.count("FileScan parquet") + p.count("Scan parquet") <= 2
    assert len(re.findall(r"\bExchange (?:range|hash)partitioning", p)) <= 1


def test_status_counts_shuffle_no_line_text(spark, data_root):
    p = plan(flights.flight_line_status_by_file(spark, f"{data_root}/sf0.01"))
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", p, flags=re.M)
    assert inputs and not any("value#" in columns for columns in inputs)


def test_aggregations_pre_aggregate_before_the_shuffle(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    for job, partial in (
        (text.word_count, "partial_count"),
        (flights.departure_delay_totals, "partial_sum"),
        (lambda spark, d: file_delay_totals(spark.read.parquet(f"{d}/flight_lines.parquet")), "partial_sum"),
        (pageviews.events_to_hourly_views, "partial_count"),
        (pageviews.resent_view_events, "partial_count"),
    ):
        p = plan(job(spark, tables_dir))
        assert partial in p, partial


def test_visit_times_take_one_step_for_each_view(spark):
    views = spark.createDataFrame([], "user_id string, ts_ms long, page string, seq long")
    p = plan(visits.with_visit_times(views))
    assert "unboundedpreceding" in p and "unboundedfollowing" not in p


def test_phrase_search_reads_its_index_once(spark, scratch):
    lines = spark.createDataFrame([("f", "a b"), ("g", "a b c")], "file_name string, value string")
    text.write_phrase_index(lines, f"{scratch}/index", f"{scratch}/files")
    p = plan(text.search_phrases(spark, phrases.short_lines(lines), f"{scratch}/index", f"{scratch}/files"))
    assert len(re.findall(r"ReadSchema: struct<.*onwards:string", p)) == 1
