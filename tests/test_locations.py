"""Job output locations and materialized intermediates."""

from __future__ import annotations

import contextlib
import io

from tallyframe.sources.locations import materialize, run_path, work_root


def test_run_paths_are_fresh_and_under_the_work_folder(spark):
    root = work_root(spark)
    a, b = run_path(spark, "job"), run_path(spark, "job")
    assert a != b and a.startswith(f"{root}/job/") and b.startswith(f"{root}/job/")
    assert run_path(spark, "job", "r1") == f"{root}/job/r1"
    assert spark.sparkContext.getCheckpointDir()


def test_materialize_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice").groupBy("twice").count()
    saved = materialize(df)
    assert sorted(saved.collect()) == sorted(df.collect())
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        saved.explain()
    assert "Exchange" not in plan.getvalue()
