"""Flight-line rules: strict and tolerant parsing, totals, means, summary,
validation, per-file replay, quantiles and cell layouts."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyframe.operators import cells, flights, upsert
from tallyframe.plans import flights as flight_jobs
from tallyframe.sources import tables

CLEAN = [
    "Year,Month,Day,c3,c4,c5,c6,c7,c8,FlightNum,TailNum,c11,c12,c13,ArrDelay,DepDelay,Origin,Dest,Distance",
    "2008,1,3,x,x,x,x,x,AA,10,N1,x,x,x,3,8,AAA,BBB,810",
    "2008,1,4,x,x,x,x,x,BB,10,N2,x,x,x,4,-3,AAA,CCC,515",
    "2008,1,5,x,x,x,x,x,AA,010,N3,x,x,x,-6,-4,BBB,AAA,810",
    "2008,2,1,x,x,x,x,x,AA,9,N4,x,x,x,10,NA,CCC,AAA,NA",
    "2008,2,2,x,x,x,x,x,AA,9,N4,x,x,x,NA,7,CCC,AAA,515",
    "Yearly totals follow",
    "2008,3,1,x,x,x,x,x,AA,1009,N5,x,x,x,1,+2,AAA,BBB,810",
    "2008,3,2,x,x,x,x,x,AA,1009,N5,x,x,x,0,NAN,AAA,BBB,810",
    "2008,4,1,x,x,x,x,x,AA,101,N6,x,x,x,5,NA,BBB,CCC,300",
    "2008,4,2,x,x,x,x,x,AA,101,N6,x,x,x,-5,NA,BBB,CCC,300,extra",
]

DAMAGED = [
    "2008,5,1,x,x,x,x,x,AA,21,N7,x,x,x,oops,6,AAA,BBB,100",
    "2008,5,2,x,x,x,x,x,AA,22,N7,x,x,x,4,1.5,AAA,BBB,100",
    "2008,5,3,x,x,x,x,x,AA,23,N7,x,x,x,4, 5,AAA,BBB,100",
    "2008,5,4,x,x,x,x,x,AA,24,N7,x,x,x,4,2147483648,AAA,BBB,100",
    "2008,5,5,x,x,x,x,x,AA,25,N7",
    "2008,5,6,x,x,x,x,x,AA,26,N7,x,x,x,4,6,,,",
    "2008,5,7",
    "",
]


def frame(spark, values, file_name="ontime/f.csv"):
    rows = [(file_name, i * 100, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_offset bigint, value string")


def test_departure_totals(spark):
    got = dict(flights.departure_delay_totals(frame(spark, CLEAN)).collect())
    assert got == {"010": -4, "10": 5, "1009": 2, "101": 0, "9": 7}


def test_arrival_means(spark):
    got = dict(flights.arrival_delay_averages(frame(spark, CLEAN)).collect())
    assert got == {"10": 3, "1009": 0, "9": 5}


def test_summary_joins_both_statistics(spark):
    got = {r[0]: (r[1], r[2]) for r in flights.flight_delay_summary(frame(spark, CLEAN)).collect()}
    assert got == {"010": (-4, None), "10": (5, 3), "1009": (2, 0), "101": (0, None), "9": (7, 5)}


def test_parse_clean_lines(spark):
    rows = flights.parse_flights(frame(spark, CLEAN)).collect()
    assert len(rows) == 9 and all(r.parse_ok for r in rows)
    no_distance = [(r.month, r.day) for r in rows if r.distance is None]
    assert no_distance == [("2", "1")]
    nine = [r for r in rows if r.flight_number == "9"]
    assert sorted((r.arr_delay, r.dep_delay) for r in nine) == [(0, 7), (10, 0)]


def test_parse_damaged_lines(spark):
    rows = flights.parse_flights(frame(spark, DAMAGED)).orderBy("line_offset").collect()
    assert [r.parse_ok for r in rows] == [False] * 8
    assert all(r.origin is None and r.dest is None and r.distance is None for r in rows)
    assert [r.flight_number for r in rows] == ["21", "22", "23", "24", "25", "26", None, None]
    assert [r.arr_delay for r in rows] == [0, 4, 4, 4, 0, 4, 0, 0]
    assert [r.dep_delay for r in rows] == [0, 0, 0, 0, 0, 6, 0, 0]
    assert rows[7].year == "" and rows[7].month is None
    assert rows[4].tail_number == "N7" and rows[6].day == "7"


def test_strict_departure_totals_fail_on_damage(spark):
    df = flights.departure_delay_totals(frame(spark, CLEAN + DAMAGED), on_error="fail")
    with pytest.raises(Exception, match="malformed flight line"):
        df.collect()
    with pytest.raises(Exception, match="malformed flight line"):
        df.count()  # the check is a filter, so it survives column pruning


def test_strict_departure_totals_pass_on_clean(spark):
    got = dict(flights.departure_delay_totals(frame(spark, CLEAN), on_error="fail").collect())
    assert got["010"] == -4


def test_drop_policy_keeps_valid_damaged_lines(spark):
    got = dict(flights.departure_delay_totals(frame(spark, DAMAGED)).collect())
    assert got == {"21": 6, "26": 6}
    means = dict(flights.arrival_delay_averages(frame(spark, DAMAGED)).collect())
    assert means == {"22": 4, "23": 4, "24": 4, "26": 4}


def test_strict_arrival_fails_without_flight_number(spark):
    df = flights.arrival_delay_averages(frame(spark, DAMAGED), on_error="fail")
    with pytest.raises(Exception, match="without a flight number"):
        df.collect()
    ok = flights.arrival_delay_averages(frame(spark, DAMAGED[:6]), on_error="fail")
    assert dict(ok.collect())["22"] == 4


def test_failed_strict_write_leaves_no_data(spark, scratch):
    path = os.path.join(scratch, "totals")
    with pytest.raises(Exception):
        flight_jobs.write_departure_totals(frame(spark, CLEAN + DAMAGED), path, on_error="fail")
    data = [f for f in os.listdir(path) if not f.startswith((".", "_"))] if os.path.exists(path) else []
    assert data == []


def test_validation_statuses(spark):
    values = CLEAN[:2] + DAMAGED[:2]
    df = frame(spark, values)
    got = {r.line_offset: (r.status, r.parse_ok) for r in flights.validate_flight_lines(df.union(df)).collect()}
    assert got == {0: ("header", None), 100: ("valid", True), 200: ("valid", False), 300: ("rejected", False)}


def test_quantiles_against_brute_force(spark):
    delays = [((i * 37) % 101) - 50 for i in range(250)]
    rows = [f"2008,1,1,x,x,x,x,x,AA,{'7' if i < 250 else '8'},N,x,x,x,0,{d},A,B,1" for i, d in enumerate(delays)]
    rows += ["2008,1,1,x,x,x,x,x,AA,8,N,x,x,x,0,5,A,B,1", "2008,1,1,x,x,x,x,x,AA,8,N,x,x,x,0,NA,A,B,1",
             "2008,1,1,x,x,x,x,x,AA,8,N,x,x,x,0,-2,A,B,1", "2008,1,1,x,x,x,x,x,AA,8,N,x,x,x,0,9,A,B,1"]
    got = {r.flight_number: r for r in flights.departure_delay_quantiles(frame(spark, rows)).collect()}
    for flight, values in (("7", delays), ("8", [5, -2, 9])):
        ordered = sorted(values)
        n = len(ordered)
        assert got[flight].n_delays == n
        for p, q in ((0.5, got[flight].p50), (0.9, got[flight].p90)):
            assert q == ordered[math.ceil(p * n) - 1]


def test_file_replay_equals_sequential_upserts(spark):
    files = {
        "ontime/2008/01/a.csv": ["2008,1,1,x,x,x,x,x,AA,1,N,x,x,x,0,5,A,B,1", "2008,1,1,x,x,x,x,x,AA,2,N,x,x,x,0,3,A,B,1"],
        "ontime/2008/02/a.csv": ["2008,2,1,x,x,x,x,x,AA,1,N,x,x,x,0,-7,A,B,1", "bad line"],
        "ontime/2008/03/a.csv": ["2008,3,1,x,x,x,x,x,AA,3,N,x,x,x,0,NA,A,B,1"],
    }
    lines = None
    for name, values in files.items():
        part = frame(spark, values, name)
        lines = part if lines is None else lines.union(part)
    stored = spark.createDataFrame(
        [("1", 100, "keep"), ("9", 4, None)], "flight_number string, total_dep_delay bigint, note string"
    )
    runs = flights.file_delay_totals(lines)
    table = stored
    for name in sorted(files):  # brute force: one upsert per file, in file order
        batch = flights.departure_delay_totals(lines.where(F.col("file_name") == name))
        table = upsert.merge_latest(table, batch, "flight_number", ["total_dep_delay"])
        replayed = sorted(tuple(r) for r in flight_jobs.replay_file_runs(runs, stored, last_file=name).collect())
        assert replayed == sorted(tuple(r) for r in table.collect())
    assert replayed == sorted(tuple(r) for r in flight_jobs.replay_file_runs(runs, stored).collect())
    assert replayed == [("1", -7, "keep"), ("2", 3, None), ("3", 0, None), ("9", 4, None)]


def test_delay_total_cells_bytes(spark):
    totals = spark.createDataFrame([("10", 35), ("7", -4)], "flight_number string, total_dep_delay bigint")
    got = {bytes(r.row_key): (r.family, r.qualifier, bytes(r.value)) for r in cells.delay_total_cells(totals).collect()}
    assert got[b"10"] == ("info", "delayTime", bytes.fromhex("3335"))
    assert got[b"7"][2] == b"-4"


def test_arrival_mean_cells_bytes(spark):
    means = spark.createDataFrame([("10", 3), ("x", -2), ("y", 2147483647)], "flight_number string, avg_arr_delay bigint")
    got = {bytes(r.row_key): (r.family, r.qualifier, bytes(r.value).hex()) for r in cells.arrival_mean_cells(means).collect()}
    assert got[b"10"] == ("avg", "", "00000003")
    assert got[b"x"][2] == "fffffffe" and got[b"y"][2] == "7fffffff"


def test_refresh_is_idempotent(spark, scratch):
    lines = frame(spark, CLEAN + DAMAGED)
    stored = spark.createDataFrame(
        [("10", 99, "keep", 1), ("77", 4, None, 2)], "flight_number string, total_dep_delay bigint, note string, written_ms bigint"
    )
    first = os.path.join(scratch, "v1")
    flight_jobs.refresh_air_totals(lines, stored, first, os.path.join(scratch, "q1"))
    v1 = spark.read.parquet(first)
    got = {r.flight_number: (r.total_dep_delay, r.note) for r in v1.collect()}
    assert got["10"] == (5, "keep") and got["77"] == (4, None) and got["21"] == (6, None)
    rejected = spark.read.parquet(os.path.join(scratch, "q1"))
    assert rejected.count() == 6 and rejected.columns == ["file_name", "line_offset", "value", "copies"]
    assert {r.copies for r in rejected.collect()} == {1}
    second = os.path.join(scratch, "v2")
    flight_jobs.refresh_air_totals(lines, v1, second, os.path.join(scratch, "q2"))
    assert sorted(spark.read.parquet(second).collect()) == sorted(v1.collect())
    with pytest.raises(AnalysisException):
        flight_jobs.refresh_air_totals(lines, v1, first, os.path.join(scratch, "q3"))


def test_delay_tables_from_text_files(spark, scratch):
    for name, values in (("a", CLEAN), ("b", DAMAGED)):
        os.makedirs(os.path.join(scratch, "lines"), exist_ok=True)
        with open(os.path.join(scratch, "lines", f"{name}.csv"), "w", encoding="utf-8") as handle:
            handle.writelines(f"{v}\n" for v in values)
    got = flight_jobs.delay_tables_from_files(spark, f"{scratch}/lines", f"{scratch}/tables")
    expected = flights.flight_delay_summary(frame(spark, CLEAN + DAMAGED))
    assert got.columns == expected.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    rejected = spark.read.parquet(f"{scratch}/tables/rejected").collect()
    assert len(rejected) == 6 and all(r.file_name.endswith("b.csv") for r in rejected)
    assert dict(spark.read.parquet(f"{scratch}/tables/means").collect())["9"] == 5
    lines = tables.read_text_files(spark, f"{scratch}/lines")
    assert flights.parse_flights(lines).count() == 17
    with pytest.raises(Exception, match="malformed flight line: .*b.csv"):
        flights.departure_delay_totals(lines, on_error="fail").collect()


def test_duplicate_lines(spark):
    df = frame(spark, CLEAN[:3])
    again = df.union(df).union(df.limit(1))
    got = flights.duplicate_lines(again, flights.line_copies(again)).collect()
    assert sorted((r.line_offset, r.value, r.copies) for r in got) == [
        (0, CLEAN[0], 3), (100, CLEAN[1], 2), (200, CLEAN[2], 2)
    ]
    assert flights.line_copies(df).count() == 0


def test_misfiled_lines(spark):
    rows = [
        ("ontime/2008/03/a.csv", 0, "2008,3,1,x"),  # in its own month
        ("ontime/2008/03/a.csv", 10, "2008,2,28,x"),  # an earlier month
        ("ontime/2008/03/a.csv", 10, "2008,2,28,x"),  # the same line again
        ("ontime/2008/03/a.csv", 20, "2008,03,5,x"),  # zero-padded month, same month
        ("ontime/2008/03/a.csv", 30, "2008,oops,5,x"),  # month not an integer: not judged
        ("ontime/2008/03/a.csv", 40, "Year,Month"),  # header
        ("elsewhere/a.csv", 0, "2008,1,1,x"),  # no month folders: not judged
        ("ontime/2008/12/b.csv", 0, "2009,1,1,x"),  # next year
    ]
    df = spark.createDataFrame(rows, "file_name string, line_offset bigint, value string")
    got = sorted(tuple(r) for r in flights.misfiled_lines(df).collect())
    assert got == [("ontime/2008/03/a.csv", 10, "2008-03", "2008-02"), ("ontime/2008/12/b.csv", 0, "2008-12", "2009-01")]


def test_line_status_by_file(spark):
    a = frame(spark, CLEAN[:3] + DAMAGED[:2], "ontime/a.csv")
    b = frame(spark, DAMAGED[6:], "ontime/b.csv")
    got = {r.file_name: tuple(r)[1:] for r in flights.line_status_by_file(a.union(a).union(b)).collect()}
    assert got == {"ontime/a.csv": (5, 1, 3, 1, 2), "ontime/b.csv": (2, 0, 0, 2, 0)}
