"""The command-line runner finds jobs by name and writes or shows results."""

from __future__ import annotations

import os

import pytest

from tallyframe.__main__ import find_job, main
from tallyframe.plans import pageviews


def test_find_job():
    assert find_job("page_views_by_hour") is pageviews.page_views_by_hour
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("refresh_totals")  # a helper over DataFrames, not a job


def test_run_writes_output(spark, data_root, scratch):
    out = os.path.join(scratch, "hours")
    main(["page_views_by_hour", f"{data_root}/sf0.001", "--output", out])
    assert sum(r.view_count for r in spark.read.parquet(out).collect()) == 600
