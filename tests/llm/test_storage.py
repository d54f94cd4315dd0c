"""Intermediate tables and when they are deleted."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from tallyframe.llm.storage import saved, temporary_tables


def folders(df) -> set[str]:
    return {os.path.dirname(urlparse(x).path) for x in df.inputFiles()}


def test_only_temporary_tables_of_the_block_go(spark):
    before = saved(spark.range(3), "storage_test")
    with temporary_tables(spark):
        (gone,) = folders(saved(before, "storage_test"))
        result = saved(before.selectExpr("id + 1 AS id"), "storage_test", lasting=True)
        assert os.path.exists(gone)
    after = saved(result, "storage_test")
    assert not os.path.exists(gone)
    assert before.count() == 3 and sorted(r.id for r in after.union(result).collect()) == [1, 1, 2, 2, 3, 3]
