"""Streaming jobs: results after stops and restarts equal the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyframe.operators import flights, pageviews, words
from tallyframe.plans import pageviews as view_jobs
from tallyframe.streaming import flights as sflights
from tallyframe.streaming import pageviews as spageviews
from tallyframe.streaming import words as swords

LINE_SCHEMA = "file_name string, line_offset bigint, value string"
EVENT_SCHEMA = "seq bigint, user_id string, page string, ts_ms bigint, received_ms bigint"


def arrive(spark, rows, schema, folder, name):
    """Drop one Parquet file of ``rows`` into the landing folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def run(started):
    for q in started if isinstance(started, list) else [started]:
        q.awaitTermination()


def test_word_count_survives_restart(spark, scratch):
    landing, ck, out = (os.path.join(scratch, p) for p in ("in", "ck", "out"))
    waves = [
        [("a", 0, "the cat “the"), ("a", 9, "")],
        [("b", 0, "“ cat\x0bdog the"), ("b", 0, "“ cat\x0bdog the")],
        [("c", 0, "The end")],
    ]
    for i, wave in enumerate(waves):
        arrive(spark, wave, LINE_SCHEMA, landing, f"{i:03d}")
        run(swords.start_word_count(spark, f"{landing}/*", ck, out, max_files_per_trigger=1))
    run(swords.start_word_count(spark, f"{landing}/*", ck, out))  # restart with nothing new
    everything = spark.createDataFrame([r for w in waves for r in w], LINE_SCHEMA)
    expected = sorted(tuple(r) for r in words.count_words(everything).collect())
    assert sorted(tuple(r) for r in swords.read_word_counts(spark, out).collect()) == expected


def test_departure_totals_stream_upserts_stored_table(spark, scratch):
    landing, ck, out, rej = (os.path.join(scratch, p) for p in ("in", "ck", "out", "rej"))
    stored = f"{scratch}/stored"
    spark.createDataFrame(
        [("10", 99, "keep", 1), ("77", 4, None, 2)], "flight_number string, total_dep_delay bigint, note string, written_ms bigint"
    ).write.parquet(stored)
    after = [
        [("10", 5, "keep"), ("77", 4, None)],
        [("10", 3, "keep"), ("77", 4, None), ("9", 0, None)],
    ]
    waves = [
        [("f1", 0, "Year,Month"), ("f1", 10, "2008,1,1,x,x,x,x,x,AA,10,N,x,x,x,0,5,A,B,1")],
        [("f2", 0, "2008,1,1,x,x,x,x,x,AA,10,N,x,x,x,0,-2,A,B,1"), ("f2", 10, "2008,5,7"), ("f2", 20, "2008,1,1,x,x,x,x,x,AA,9,N,x,x,x,0,NA,A,B,1")],
    ]
    for i, wave in enumerate(waves):
        arrive(spark, wave, LINE_SCHEMA, landing, f"{i:03d}")
        run(sflights.start_departure_totals(spark, f"{landing}/*", ck, out, rej, stored, max_files_per_trigger=1))
        assert sorted(tuple(r) for r in sflights.read_totals(spark, out).collect()) == after[i]
    assert spark.read.parquet(out).where("written_ms IS NULL").count() == 0
    assert [r.value for r in spark.read.parquet(rej).collect()] == ["2008,5,7"]


def test_page_view_ingest_equals_one_shot_load(spark, scratch):
    landing, ck, out, rej = (os.path.join(scratch, p) for p in ("in", "ck", "out", "rej"))
    waves = [
        [(5, "User 0", "/p/5", 1000, 1), (1, "User 1", "/p/1", 2000, 2)],
        [(2, "User 0", None, 1000, 3), (3, None, "/x", 7, 4), (4, "User 0", "/p/4", 1000, 5)],
        [(6, "User 1", None, 2000, 6), (7, "user 1", "/p/7", 2000, 7)],
    ]
    for i, wave in enumerate(waves):
        arrive(spark, wave, EVENT_SCHEMA, landing, f"{i:03d}")
        run(spageviews.start_page_view_ingest(spark, f"{landing}/*", ck, out, rej, max_files_per_trigger=1))
        so_far = spark.createDataFrame([r for w in waves[: i + 1] for r in w], EVENT_SCHEMA)
        previous = f"{scratch}/v{i - 1}" if i else None
        current = spageviews.read_page_view_table(spark, out, previous)
        assert sorted(map(tuple, current.collect())) == sorted(map(tuple, view_jobs.latest_cells(so_far).collect()))
        spageviews.compact_page_view_table(spark, out, f"{scratch}/v{i}", previous)
    everything = spark.createDataFrame([r for w in waves for r in w], EVENT_SCHEMA)
    expected = sorted(tuple(r) for r in view_jobs.latest_cells(everything).collect())
    got = sorted(tuple(r) for r in spageviews.read_page_view_table(spark, out).collect())
    assert got == expected
    assert {r.user_id: r.page for r in spageviews.read_page_view_table(spark, out).collect()}["User 0"] == "/p/5"
    assert spark.read.parquet(rej).count() == 1


def test_hourly_views_count_late_repeats_once(spark, scratch):
    landing, ck, out = (os.path.join(scratch, p) for p in ("in", "ck", "out"))
    hour = 3_600_000
    waves = [
        [(1, "u", "p", 0, 1), (2, "v", "p", 5 * hour, 2)],
        [(3, "u", None, 0, 3), (4, "w", "p", -1, 4), (5, "x", "p", 253402300800000, 5)],
    ]
    for i, wave in enumerate(waves):
        arrive(spark, wave, EVENT_SCHEMA, landing, f"{i:03d}")
        run(spageviews.start_hourly_views(spark, f"{landing}/*", ck, out, max_files_per_trigger=1))
    everything = spark.createDataFrame([r for w in waves for r in w], EVENT_SCHEMA)
    expected = dict(pageviews.hourly_views_from_events(everything).collect())
    assert dict(spageviews.read_hourly_views(spark, out).collect()) == expected == {0: 1, 5: 1, 23: 2}


def test_hourly_views_while_events_keep_arriving(spark, scratch):
    """Both stages run at once; the second picks up what the first leaves."""
    import time

    landing, out = f"{scratch}/in", f"{scratch}/out"
    arrive(spark, [(1, "u", "p", 0, 1), (2, "u", "p", 0, 2)], EVENT_SCHEMA, landing, "000")
    running = spageviews.start_hourly_views(spark, f"{landing}/*", f"{scratch}/ck", out, max_files_per_trigger=1, available_now=False)
    arrive(spark, [(3, "u", "p", 0, 3), (4, "v", "p", 0, 4)], EVENT_SCHEMA, landing, "001")
    got, deadline = {}, time.time() + 90
    while got != {0: 2} and time.time() < deadline:
        time.sleep(0.5)
        if os.path.isdir(out) and any(os.path.exists(f"{out}/{b}/_SUCCESS") for b in os.listdir(out)):
            got = dict(spageviews.read_hourly_views(spark, out).collect())
    for query in running:
        query.stop()
    assert got == {0: 2}


def test_clock_hours_and_late_windows(spark, scratch):
    hour = 3_600_000
    base = 1_388_534_400_000
    first, later = base + hour + 9, base + 5 * hour + 9
    waves = [
        # "ahead" is dated months after its arrival and must not close any window.
        [(1, "u", "p", base + 10, first), (2, "v", "p", base + hour + 5, first), (7, "ahead", "p", base + 5000 * hour, first)],
        [(3, "w", "p", base + 5 * hour, later), (4, "u", "p", base + 10, later)],
        [(5, "late", "p", base + 20, later), (6, "y", "p", base + 5 * hour + 1, later)],
    ]
    landing = os.path.join(scratch, "in")
    for i, wave in enumerate(waves):
        arrive(spark, wave, EVENT_SCHEMA, landing, f"{i:03d}")
        run(spageviews.start_clock_hour_views(spark, f"{landing}/*", f"{scratch}/ck1", f"{scratch}/out1", max_files_per_trigger=1))
        run(spageviews.start_late_view_windows(spark, f"{landing}/*", f"{scratch}/ck2", f"{scratch}/out2", lateness="1 hour", max_files_per_trigger=1))
    clock = {r.hour_start.replace(tzinfo=None): r.view_count for r in spageviews.read_clock_hour_views(spark, f"{scratch}/out1").collect()}
    assert sorted(clock.values()) == [1, 1, 2, 2]
    windows = sorted((r.window_start.replace(tzinfo=None), r.view_count) for r in spark.read.parquet(f"{scratch}/out2").collect())
    # Hours 0 and 1 closed once the watermark (largest time minus one hour)
    # passed them: hour 0 holds "u" once although it was re-sent, and "late"
    # arrived after it closed, so it was dropped. Hour 5 is still open.
    starts = sorted(clock)
    assert windows == [(starts[0], 1), (starts[1], 1)]


def test_flight_record_ingest_exactly_once(spark, scratch):
    landing, ck, out = (os.path.join(scratch, p) for p in ("in", "ck", "out"))
    waves = [
        [("f1", 0, "Year,x"), ("f1", 5, "2008,1,1,x,x,x,x,x,AA,10,N,x,x,x,3,5,A,B,NA")],
        [("f2", 0, "2008,5,7"), ("f2", 0, "2008,5,7"), ("f2", 9, "")],
    ]
    for i, wave in enumerate(waves):
        arrive(spark, wave, LINE_SCHEMA, landing, f"{i:03d}")
        run(sflights.start_flight_record_ingest(spark, f"{landing}/*", ck, out, max_files_per_trigger=1))
        run(sflights.start_flight_record_ingest(spark, f"{landing}/*", ck, out))
    everything = spark.createDataFrame([r for w in waves for r in w], LINE_SCHEMA)
    expected = flights.parse_flights(everything).select(*sflights.RECORD_COLUMNS)
    got = sflights.read_ingested_records(spark, out)
    assert got.count() == 4
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert got.where(F.col("file_name") == "f2").count() == 3
    assert set(spark.read.parquet(out).columns) == {*flights.parse_flights(everything).columns, "source_month"}


def test_abrupt_stop_then_resume(spark, scratch):
    """Stop continuously running queries without waiting for a batch to end,
    then resume from the same checkpoints: counts and cells equal the batch
    jobs, so nothing was lost or applied twice."""
    import time

    landing = os.path.join(scratch, "in")
    text_rows = [(f"t{i}", j, f"w{j % 3} “x common") for i in range(4) for j in range(50)]
    event_rows = [(i, f"u{i % 7}", f"/p{i % 5}" if i % 4 else None, 1000 * (i % 11), i) for i in range(200)]
    for i in range(4):
        arrive(spark, text_rows[i * 50:(i + 1) * 50], LINE_SCHEMA, os.path.join(landing, "text"), f"{i:03d}")
        arrive(spark, event_rows[i * 50:(i + 1) * 50], EVENT_SCHEMA, os.path.join(landing, "events"), f"{i:03d}")
    running = [
        swords.start_word_count(
            spark, f"{landing}/text/*", f"{scratch}/ck1", f"{scratch}/out1", max_files_per_trigger=1,
            available_now=False, interval="0 seconds",
        ),
        spageviews.start_page_view_ingest(
            spark, f"{landing}/events/*", f"{scratch}/ck2", f"{scratch}/out2", f"{scratch}/rej2",
            max_files_per_trigger=1, available_now=False, interval="0 seconds",
        ),
    ]
    deadline = time.time() + 60
    while time.time() < deadline and any(q.lastProgress is None for q in running):
        time.sleep(0.2)
    for q in running:
        q.stop()
    run(swords.start_word_count(spark, f"{landing}/text/*", f"{scratch}/ck1", f"{scratch}/out1"))
    run(spageviews.start_page_view_ingest(spark, f"{landing}/events/*", f"{scratch}/ck2", f"{scratch}/out2", f"{scratch}/rej2"))
    text_df = spark.createDataFrame(text_rows, LINE_SCHEMA)
    assert sorted(map(tuple, swords.read_word_counts(spark, f"{scratch}/out1").collect())) == sorted(
        map(tuple, words.count_words(text_df).collect())
    )
    events_df = spark.createDataFrame(event_rows, EVENT_SCHEMA)
    assert sorted(map(tuple, spageviews.read_page_view_table(spark, f"{scratch}/out2").collect())) == sorted(
        map(tuple, view_jobs.latest_cells(events_df).collect())
    )


def test_state_partitions_leave_the_session_alone(spark):
    from tallyframe.streaming.common import session_for_state

    before = spark.conf.get("spark.sql.shuffle.partitions")
    session = session_for_state(spark, 3)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert session.sparkContext is spark.sparkContext
    assert session_for_state(spark, None) is spark
