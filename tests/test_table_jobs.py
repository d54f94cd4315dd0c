"""Table-writing jobs on the stored tables: the one-pass file replay equals
a literal loop of per-file upserts, and re-applying the same input to a
written table version changes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from table_helpers import as_rows, duck
from tallyframe.operators import flights, upsert
from tallyframe.plans import flights as flight_jobs
from tallyframe.plans import pageviews as view_jobs
from tallyframe.sources import tables


def test_file_replay_equals_upsert_loop(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.01"
    lines = tables.flight_lines(spark, tables_dir)
    stored = tables.air_totals(spark, tables_dir).select("flight_number", "total_dep_delay", "note")
    flight_jobs.write_file_runs(lines, f"{scratch}/runs")
    replayed = flight_jobs.replay_file_runs(spark.read.parquet(f"{scratch}/runs"), stored)
    table = stored
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    for i, name in enumerate(names):  # brute force: one written table version per source file, in order
        batch = flights.departure_delay_totals(lines.where(F.col("file_name") == name))
        version = os.path.join(scratch, f"v{i}")
        upsert.merge_latest(table, batch, "flight_number", ["total_dep_delay"]).write.parquet(version)
        table = spark.read.parquet(version)
    assert len(names) > 1
    assert as_rows(replayed.collect()) == as_rows(table.collect())


def test_page_view_upsert_is_idempotent(spark, data_root, scratch):
    tables_dir = f"{data_root}/odd"
    events = tables.view_events(spark, tables_dir)
    first = os.path.join(scratch, "v1")
    view_jobs.load_page_views(events, first, os.path.join(scratch, "q1"), existing=tables.page_view_rows(spark, tables_dir))
    second = os.path.join(scratch, "v2")
    view_jobs.load_page_views(events, second, os.path.join(scratch, "q2"), existing=spark.read.parquet(first))
    assert as_rows(spark.read.parquet(first).collect()) == as_rows(spark.read.parquet(second).collect())


def test_word_report_order_on_the_corpus(spark, data_root, scratch):
    from tallyframe.plans import sql_statement, text

    tables_dir = f"{data_root}/sf0.01"
    path = os.path.join(scratch, "report")
    text.write_word_report(tables.text_lines(spark, tables_dir), path)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    lines = []
    for part in parts:
        with open(os.path.join(path, part), "rb") as handle:
            lines += handle.read().decode("utf-8").split("\n")[:-1]
    keys = [line.rsplit("\t", 1)[0].encode("utf-8") for line in lines]
    assert all(a < b for a, b in zip(keys, keys[1:]))
    got = sorted((line.rsplit("\t", 1)[0], int(line.rsplit("\t", 1)[1])) for line in lines)
    expected = sorted(duck(tables_dir).sql(sql_statement("word_counts")).fetchall())
    assert got == expected


def test_change_log_folds_into_the_last_version(spark, data_root):
    from tallyframe.plans import sql_statement

    for folder in ("odd", "sf0.001"):
        got = view_jobs.page_view_change_log_compaction(spark, f"{data_root}/{folder}").collect()
        assert as_rows(got) == as_rows(duck(f"{data_root}/{folder}").sql(sql_statement("compacted_page_views")).fetchall())
