"""Row keys, decoding, hourly counts, keyed loads and upserts, generation."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyframe.operators import cells, pageviews, upsert
from tallyframe.plans import pageviews as view_jobs

VIEWS = [
    ("User 0", 1388534400000, "5D62482AD90B258BD8C88F5AAC6AE4E3000001434B198400", 0, 8),
    ("User 0", 1388537999999, "5D62482AD90B258BD8C88F5AAC6AE4E3000001434B50727F", 0, 8),
    ("User 1", 1402824600000, "E2D38E18759EA68BACE101AB39D62E41000001469EDCA9C0", 9, 17),
    ("User 1", 1402826400000, "E2D38E18759EA68BACE101AB39D62E41000001469EF82100", 10, 18),
    ("User 99", 1419724799000, "B1B50AD164CCB3DD116C241DD63EFE850000014A8E313C18", 23, 7),
    ("User 2", -3600001, "1C1EB4329E9B82168BAAAA84B065209FFFFFFFFFFFC9117F", 22, 6),
]

EVENT_SCHEMA = "seq bigint, user_id string, page string, ts_ms bigint"
ROW_SCHEMA = "row_key binary, user_id string, page string"


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(
        [(i, u, f"/page/{i}", t) for i, (u, t, *_rest) in enumerate(VIEWS)], EVENT_SCHEMA
    )


@pytest.fixture()
def stored(spark, events):
    return pageviews.key_page_views(events).select("row_key", "user_id", "page")


def test_row_keys(events):
    got = [bytes(r.row_key).hex().upper() for r in pageviews.key_page_views(events).orderBy("seq").collect()]
    assert got == [v[2] for v in VIEWS]


def test_null_user_or_time_gives_no_key(spark):
    df = spark.createDataFrame([(1, None, "p", 5), (2, "u", "p", None), (3, "", None, 0)], EVENT_SCHEMA)
    keys = [r.row_key for r in pageviews.key_page_views(df).orderBy("seq").collect()]
    assert keys[0] is None and keys[1] is None and len(keys[2]) == 24


def test_decode_inverts_key(stored):
    got = sorted((r.ts_ms, r.key_ok) for r in pageviews.decode_page_views(stored).collect())
    assert got == sorted((v[1], True) for v in VIEWS)


def test_hours_utc_and_shanghai(spark, stored):
    utc = dict(pageviews.page_views_by_hour(stored).collect())
    assert utc == {0: 2, 9: 1, 10: 1, 22: 1, 23: 1}
    sh = dict(pageviews.page_views_by_hour(stored, tz="Asia/Shanghai").collect())
    expected = {}
    for v in VIEWS:
        expected[v[4]] = expected.get(v[4], 0) + 1
    assert sh == expected


def test_hours_ignore_session_time_zone(spark, stored):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        utc = dict(pageviews.page_views_by_hour(stored).collect())
        sh = dict(pageviews.page_views_by_hour(stored, tz="Asia/Shanghai").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == {0: 2, 9: 1, 10: 1, 22: 1, 23: 1}
    assert sh[8] == 2


def odd_keys(spark, stored):
    # Made-up damaged keys: two bytes; a digest followed by year 10000; a
    # valid key followed by trailing bytes; a valid key holding -1.
    far = (253402300800000).to_bytes(8, "big", signed=True)
    extra = bytes.fromhex(VIEWS[2][2]) + b"\x01\x02"
    minus_one = b"\x00" * 16 + (-1).to_bytes(8, "big", signed=True)
    odd = spark.createDataFrame(
        [(bytes.fromhex("0102"), "u", "p"), (b"\x11" * 16 + far, None, None), (extra, "u", None), (minus_one, None, "p")],
        ROW_SCHEMA,
    )
    return stored.unionByName(odd)


def test_bad_keys_count_at_minus_one_or_drop(spark, stored):
    rows = odd_keys(spark, stored)
    counted = dict(pageviews.page_views_by_hour(rows).collect())
    assert counted[23] == 4 and counted[9] == 2 and sum(counted.values()) == rows.count()
    dropped = dict(pageviews.page_views_by_hour(rows, on_bad_key="drop").collect())
    assert dropped[23] == 2 and dropped[9] == 2
    decoded = {bytes(r.row_key).hex(): (r.ts_ms, r.key_ok) for r in pageviews.decode_page_views(rows).collect()}
    assert decoded["0102"] == (-1, False)
    assert decoded[("00" * 16) + "ff" * 8] == (-1, True)


def test_key_audit_reasons(spark, stored):
    got = sorted((r.key_length, r.reason) for r in pageviews.key_audit(odd_keys(spark, stored)).collect())
    assert got == [(2, "short_key"), (24, "time_out_of_range")]


def test_hourly_views_from_events_counts_keys_once(spark, events):
    resent = spark.createDataFrame([(100, "User 0", None, 1388534400000), (101, None, "p", 5)], EVENT_SCHEMA)
    got = dict(pageviews.hourly_views_from_events(events.unionByName(resent)).collect())
    assert got == {0: 2, 9: 1, 10: 1, 22: 1, 23: 1}


def test_page_view_cells(spark):
    rows = spark.createDataFrame([(b"k1", "u", ""), (b"k2", None, None), (b"k3", None, "p")], ROW_SCHEMA)
    got = sorted((bytes(r.row_key), r.family, r.qualifier, bytes(r.value)) for r in cells.page_view_cells(rows).collect())
    assert got == [(b"k1", "info", "page", b""), (b"k1", "info", "userId", b"u"), (b"k3", "info", "page", b"p")]


def test_latest_values_ignore_nulls(spark):
    df = spark.createDataFrame([(b"k", "a", "p1", 1), (b"k", None, "p2", 3), (b"k", "b", None, 2)], "row_key binary, user_id string, page string, seq bigint")
    r = upsert.latest_values(df, "row_key", ["user_id", "page"], "seq").first()
    assert (r.user_id, r.page) == ("b", "p2")


def test_merge_keeps_other_columns_and_repeats_safely(spark):
    stored = spark.createDataFrame(
        [("10", 99, "keep", 5), ("77", 4, None, 6)], "flight_number string, total_dep_delay bigint, note string, written_ms bigint"
    )
    batch = spark.createDataFrame([("10", 5, 1), ("9", 1, 2), ("9", 7, 3), ("77", 4, 4)], "flight_number string, total_dep_delay bigint, seq bigint")
    latest = upsert.latest_values(batch, "flight_number", ["total_dep_delay"], "seq")
    merged = upsert.merge_latest(stored, latest, "flight_number", ["total_dep_delay"], ("written_ms", F.lit(8)))
    expected = [("10", 5, "keep", 8), ("77", 4, None, 6), ("9", 7, None, 8)]
    assert sorted(tuple(r) for r in merged.collect()) == expected
    again = upsert.merge_latest(merged, latest, "flight_number", ["total_dep_delay"], ("written_ms", F.lit(9)))
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_load_and_upsert_tables(spark, events, stored, scratch):
    resent = spark.createDataFrame(
        [(10, "User 0", None, 1388534400000), (11, "User 0", "/page/new", 1388534400000), (12, None, "x", 1)], EVENT_SCHEMA
    )
    new_events = events.unionByName(resent)
    out = os.path.join(scratch, "table")
    view_jobs.load_page_views(new_events, out, os.path.join(scratch, "rejected"))
    table = {bytes(r.row_key).hex().upper(): (r.user_id, r.page) for r in spark.read.parquet(out).collect()}
    assert len(table) == 6 and table[VIEWS[0][2]] == ("User 0", "/page/new")
    assert spark.read.parquet(os.path.join(scratch, "rejected")).count() == 1
    keys = [bytes(r.row_key) for r in spark.read.parquet(out).collect()]
    assert keys == sorted(keys)

    existing = spark.createDataFrame([(bytes.fromhex(VIEWS[1][2]), "old", "/old"), (b"\x01\x02", "short", None)], ROW_SCHEMA)
    merged_path = os.path.join(scratch, "merged")
    view_jobs.load_page_views(new_events, merged_path, os.path.join(scratch, "rejected2"), existing=existing)
    merged = {bytes(r.row_key).hex().upper(): (r.user_id, r.page) for r in spark.read.parquet(merged_path).collect()}
    assert merged[VIEWS[1][2]] == ("User 0", "/page/1") and merged["0102"] == ("short", None) and len(merged) == 7
    with pytest.raises(AnalysisException):
        view_jobs.load_page_views(new_events, out, os.path.join(scratch, "rejected3"), existing=spark.read.parquet(out))


def test_hourly_report_is_one_ordered_file(spark, stored, scratch):
    path = os.path.join(scratch, "report")
    view_jobs.write_hourly_report(stored, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(path, parts[0]), encoding="utf-8").read().splitlines()
    assert lines == ["0\t2", "9\t1", "10\t1", "22\t1", "23\t1"]
    with pytest.raises(Exception):
        view_jobs.write_hourly_report(stored, path)


def test_generated_views(spark):
    views = pageviews.generate_page_views(spark, 10000, num_partitions=3)
    first = views.where(F.col("seq") < 3).orderBy("seq").collect()
    assert [r.ts_ms for r in first] == [1402528620185, 1410333094001, 1410824154175]
    assert [r.user_id for r in first] == ["User 0", "User 1", "User 2"]
    assert views.select("row_key").distinct().count() == 10000
    again = pageviews.generate_page_views(spark, 10000, num_partitions=7)
    assert views.exceptAll(again).count() == 0
    decoded = pageviews.decode_page_views(views.select("row_key", "user_id", "page")).select(
        "row_key", F.col("ts_ms").alias("decoded")
    )
    assert decoded.join(views, "row_key").where(F.col("decoded") != F.col("ts_ms")).count() == 0
    days = views.select(F.dayofmonth(F.timestamp_millis("ts_ms"))).distinct().collect()
    assert max(r[0] for r in days) <= 27


def test_resent_events(spark):
    schema = "seq bigint, user_id string, page string, ts_ms bigint, received_ms bigint"
    rows = [
        (1, "u", "/a", 10, 100),
        (2, "u", None, 10, 400),  # re-sent without a page
        (3, "u", "/b", 10, 900),  # re-sent with another page
        (4, "U", "/a", 10, 950),  # differs in case: another key
        (5, None, "/a", 10, 990),  # no user: no key
        (6, "v", "/c", 20, 1000),
    ]
    got = pageviews.resent_events(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.user_id, r.ts_ms, r.events, r.pages, r.first_seq, r.last_seq, r.resend_lag_ms) == ("u", 10, 3, 2, 1, 3, 800)


def test_repair_restores_only_missing_users_of_complete_keys(spark):
    key = lambda user, size=24: hashlib.md5(user.encode()).digest() + bytes(size - 16)
    rows = [(key("a"), None, "/1"), (key("a", 20), None, "/2"), (key("b"), "other", "/3"), (key(""), None, None), (key("?"), None, "/5")]
    stored = spark.createDataFrame(rows, "row_key binary, user_id string, page string")
    known = spark.createDataFrame([("a",), ("a",), ("b",), ("",), (None,)], "user_id string")
    got = {bytes(r.row_key): tuple(r)[1:] for r in pageviews.repair_users(stored, known).collect()}
    assert got == {
        key("a"): ("a", "/1", True), key("a", 20): (None, "/2", False), key("b"): ("other", "/3", False),
        key(""): ("", None, True), key("?"): (None, "/5", False),
    }


def test_visits_split_after_a_long_pause(spark):
    minute = 60_000
    # Made-up views: a pause of exactly 30 minutes goes on, one millisecond more does not.
    times = [(0, "/a"), (30 * minute, "/a"), (30 * minute, None), (60 * minute + 1, "/b"), (-5 * minute, "/c")]
    rows = pageviews.with_row_key(spark.createDataFrame([("u", p, t) for t, p in times], "user_id string, page string, ts_ms bigint"))
    short = spark.createDataFrame([(bytes(9), "u", "/a")], "row_key binary, user_id string, page string")
    got = pageviews.visits(rows.select("row_key", "user_id", "page").union(short))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [(-5 * minute, 30 * minute, 4, 2), (60 * minute + 1, 60 * minute + 1, 1, 1)]
    assert pageviews.visits(short).count() == 0
