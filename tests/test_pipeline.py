"""Generated views through the whole keyed pipeline: generate, bulk-load
the keyed table, scan it, count views per hour and write the report; the
result must not depend on the partition count."""

from __future__ import annotations

import os

from tallyframe.operators import pageviews
from tallyframe.plans import pageviews as view_jobs
from tallyframe.sources import reports
from tallyframe.streaming import pageviews as spageviews


def run_pipeline(spark, folder, partitions):
    views = pageviews.generate_page_views(spark, 10_000, num_partitions=partitions)
    table = os.path.join(folder, f"table-{partitions}")
    view_jobs.load_page_views(views, table, os.path.join(folder, f"rejected-{partitions}"))
    stored = spark.read.parquet(table)
    report = os.path.join(folder, f"report-{partitions}")
    view_jobs.write_hourly_report(stored, report)
    return stored, reports.read_report(spark, report, "hour_of_day", "long", "view_count", "long")


def test_generate_load_scan_report(spark, scratch):
    stored_a, report_a = run_pipeline(spark, scratch, 2)
    stored_b, report_b = run_pipeline(spark, scratch, 5)
    assert stored_a.count() == 10_000
    counts = dict(report_a.collect())
    assert sum(counts.values()) == 10_000 and set(counts) <= set(range(24))
    assert counts == dict(report_b.collect())
    assert sorted(stored_a.collect()) == sorted(stored_b.collect())
    users = {r.user_id: r.page for r in stored_a.select("user_id", "page").distinct().collect()}
    assert len(users) == 100 and all(page == "/page/" + user.split(" ")[1] for user, page in users.items())


def test_change_log_compaction(spark, scratch):
    schema = "seq bigint, user_id string, page string, ts_ms bigint, received_ms bigint"
    landing = os.path.join(scratch, "in")
    for i, rows in enumerate([[(1, "u", "/a", 5, 1)], [(2, "u", None, 5, 2), (3, "v", "/b", 6, 3)]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"{i:03d}"))
        spageviews.start_page_view_ingest(
            spark, f"{landing}/*", f"{scratch}/ck", f"{scratch}/log", f"{scratch}/rej", max_files_per_trigger=1
        ).awaitTermination()
    spageviews.compact_page_view_table(spark, f"{scratch}/log", f"{scratch}/table")
    table = spark.read.parquet(f"{scratch}/table").collect()
    assert sorted((r.user_id, r.page) for r in table) == [("u", "/a"), ("v", "/b")]
    keys = [bytes(r.row_key) for r in table]
    assert keys == sorted(keys)
