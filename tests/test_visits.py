"""Visits followed live equal those over all events, however the stream is cut."""

from __future__ import annotations

import random

import pytest

from table_helpers import as_rows
from tallyframe.sources.tables import VIEW_EVENTS_SCHEMA
from tallyframe.streaming import visits

DAY = 86_400_000


def expected(events: list[tuple]) -> list[tuple]:
    views: dict[tuple, dict] = {}
    for seq, user, page, ts, received in events:
        if user is not None and ts is not None and received - ts <= 10 * DAY:
            pages = views.setdefault((user, ts), {})
            if page is not None:
                pages[seq] = page
    out: list[list] = []
    for (user, ts), pages in sorted(views.items()):
        page = pages[max(pages)] if pages else None
        if out and out[-1][0] == user and ts - out[-1][2] <= 1_800_000:
            out[-1][2:] = [ts, out[-1][3] + 1, out[-1][4], page]
        else:
            out.append([user, ts, ts, 1, page, page])
    return [tuple(x) for x in out]


@pytest.mark.parametrize("cuts", [[0, 400], [0, 1, 150, 160, 390, 400]])
def test_visits_do_not_depend_on_batches(spark, scratch, cuts):
    rng = random.Random(6)
    events, received = [], 0
    for seq in range(400):
        received += rng.choice([0, 60_000, 1_000_000, DAY // 6])
        ts = received - rng.choice([0, 1, 1_700_000, 1_800_000, DAY, 10 * DAY, 10 * DAY + 1])
        if events and rng.random() < 0.1:
            ts = rng.choice(events[-20:])[3]
        events.append((seq, rng.choice(["a", "b", "B", "", None]), rng.choice(["/x", "/y", None]), ts, received))
    for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        spark.createDataFrame(events[a:b], VIEW_EVENTS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        visits.start_visits(spark, f"{scratch}/in/*", f"{scratch}/state", f"{scratch}/out", state_partitions=2).awaitTermination()
    assert as_rows(visits.read_visits(spark, f"{scratch}/out").collect()) == as_rows(expected(events))
    kept = spark.read.parquet(f"{scratch}/out/open/batch_id={len(cuts) - 2}").where("user_id IS NOT NULL")
    assert kept.agg({"ts_ms": "min"}).first()[0] >= received - 10 * DAY - 3 * DAY
