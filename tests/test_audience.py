"""Users per period and importance of pages against plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from tallyframe.operators import audience
from tallyframe.plans import pageviews
from tallyframe.sources.tables import PAGE_VIEW_ROWS_SCHEMA, page_view_rows

FIRST, END = -62_135_596_800_000, 253_402_300_800_000


def views_of(rows) -> list[tuple[bytes, int, bytes, str | None]]:
    """User, time, key and page of the rows whose key can be decoded."""
    out = []
    for key, page in rows:
        key = bytes(key)
        time = int.from_bytes(key[16:24], "big", signed=True)
        if len(key) >= 24 and FIRST <= time < END:
            out.append((key[:16], time, key, page))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_users_per_period(spark, data_root, folder):
    rows = page_view_rows(spark, f"{data_root}/{folder}").select("row_key", "page").collect()
    users = defaultdict(set)
    for user, time, *_ in views_of(rows):
        day = (datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=time)).date()
        users["month", day.replace(day=1)].add(user)
        users["week", day - timedelta(days=day.weekday())].add(user)
    got = {(r.period, r.start_date): r for r in pageviews.active_users_by_period(spark, f"{data_root}/{folder}").collect()}
    assert set(got) == set(users)
    for (period, start), own in users.items():
        before = start - timedelta(days=7 if period == "week" else 1) if start.year > 1 else None
        before = users.get((period, before if period == "week" or before is None else before.replace(day=1)), set())
        row = got[period, start]
        assert abs(row.approx_users - len(own)) <= 0.05 * len(own)
        assert abs(row.approx_returning - len(own & before)) <= 0.05 * len(own | before)


def solved(rows) -> dict[str, float]:
    """The exact importance, from a dense system of equations."""
    views = sorted((v for v in views_of(rows) if v[3] is not None), key=lambda v: v[:3])
    pages = sorted({v[3] for v in views})
    place = {p: i for i, p in enumerate(pages)}
    moves = np.zeros((len(pages), len(pages)))
    for a, b in zip(views, views[1:], strict=False):
        if a[0] == b[0] and b[1] - a[1] <= 1_800_000 and a[3] != b[3]:
            moves[place[b[3]], place[a[3]]] += 1
    leaving = moves.sum(axis=0)
    follow = np.where(leaving > 0, moves / np.maximum(leaving, 1), 1 / len(pages))
    found = np.linalg.solve(np.eye(len(pages)) - 0.85 * follow, np.full(len(pages), 0.15 / len(pages)))
    return dict(zip(pages, found.tolist(), strict=True))


def test_page_importance(spark, data_root):
    rows = page_view_rows(spark, f"{data_root}/sf0.001").select("row_key", "page").collect()
    got = {r.page: r.importance for r in pageviews.page_importance(spark, f"{data_root}/sf0.001").collect()}
    assert got == pytest.approx(solved(rows), rel=1e-3) and sum(got.values()) == pytest.approx(1)


def test_importance_on_made_up_moves(spark):
    rng = random.Random(3)
    key = lambda user, time: hashlib.md5(user.encode()).digest() + time.to_bytes(8, "big", signed=True)
    rows = {}
    for user in "abc":
        time = 0
        for _ in range(150):
            time += rng.choice([1000, 600_000, 1_800_000, 1_800_001, 9_000_000])
            rows[key(user, time)] = rng.choice(["/a", "/a", "/b", "/c", "/d", None])
    rows[key("z", 5)] = "/end"
    rows[b"short"] = "/none"
    frame = spark.createDataFrame([(bytearray(k), None, p) for k, p in rows.items()], PAGE_VIEW_ROWS_SCHEMA)
    got = {r.page: r.importance for r in audience.page_importance(frame).collect()}
    assert got == pytest.approx(solved(rows.items()), rel=1e-3)
    moves = {(r.source, r.target): r.moves for r in audience.page_moves(frame).collect()}
    views = sorted((v for v in views_of(rows.items()) if v[3] is not None), key=lambda v: v[:3])
    near = [(a[3], b[3]) for a, b in zip(views, views[1:], strict=False) if a[0] == b[0] and b[1] - a[1] <= 1_800_000]
    assert moves == Counter(x for x in near if x[0] != x[1])
    assert audience.page_importance(frame.limit(0)).count() == 0


def test_versions_are_compared_without_a_shuffle(spark, data_root):
    plan = pageviews.page_view_version_changes(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" in plan
