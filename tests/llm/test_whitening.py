"""Whitening against numpy over small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm.queries import whitened_embeddings
from tallyframe.llm.spectral import eigenvectors
from tallyframe.llm.whitening import fit_whitening, whitened, whole_entries


@pytest.mark.parametrize("spectrum", [[5.0], [3, 3, 1, 1, 1], [1, 1, 1, 1], [0, 0, 0], np.logspace(0, -12, 20), np.linspace(1, 2, 40)])
def test_components_of_a_matrix(spectrum):
    n = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))[0]
    a = turn * spectrum @ turn.T
    values, vectors = eigenvectors((a + a.T) / 2)
    assert np.allclose(values, sorted(spectrum, reverse=True), rtol=0, atol=1e-14 * n)
    assert np.allclose(vectors.T @ vectors, np.eye(n), rtol=0, atol=1e-13)
    assert np.allclose(a @ vectors, vectors * values, rtol=0, atol=1e-14 * n)


def expected(rows: list[list[float] | None]) -> tuple[np.ndarray, np.ndarray]:
    """The fit list and its covariance."""
    x = sorted({tuple(math.floor(64 * np.float64(np.float32(c))) + 1_000_000 for c in v) for v in rows})
    x = np.array(x, dtype=np.float64)
    return x, np.cov(x.T, bias=True)


def test_rows_are_whitened(spark, tmp_path):
    rng = np.random.default_rng(2)
    scales = np.linspace(3, 0.2, 20)
    good = (rng.standard_normal((300, 20)) * scales + 5).tolist()
    good += [good[0]] * 200
    bad = [None, [None] * 20, [math.nan] * 20, [math.inf] + [0.0] * 19]
    rows = [(i, v, "x") for i, v in enumerate(good + bad)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).toPandas()
    x, covariance = expected(good)
    n, values = len(x), np.linalg.eigvalsh(covariance)[::-1]
    assert len(got) == len(good) * 16 and set(got.n) == {n} == {300} and got.identity_error.iloc[0] < 1e-10 and got.identity_error.nunique() == 1
    wide = got.pivot_table(index="vec_id", columns="component", values="whitened")
    fitted = wide.iloc[:300].to_numpy()
    assert np.allclose(fitted.T @ fitted / n, np.eye(16), atol=1e-9) and np.allclose(wide.loc[0], wide.loc[400])
    shares = got.groupby("component").explained.first().to_numpy()
    assert np.allclose(shares, values[:16] / values.sum(), rtol=1e-9)
    deviation = got.groupby("vec_id").deviation.first()
    for i in (0, 7, 299):
        own = [math.floor(64 * np.float64(np.float32(c))) + 1_000_000 for c in good[i]]
        assert deviation[i] == sum((n * a - int(s)) ** 2 for a, s in zip(own, x.sum(axis=0), strict=True))


def test_odd_vectors(spark):
    make = lambda rows: spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", whole_entries(F.col("v")).alias("x"))
    empty = make([])
    assert fit_whitening(empty) is None and whitened(empty, None).count() == 0
    # One direction has no variance, a vector has another length, and sums pass 64 bits.
    huge = 2.0**45
    rows = make([(1, [huge, 1.0]), (2, [-huge, 1.0]), (3, [0.0, 1.0]), (None, [0.0, 1.0]), (5, [1.0]), (6, []), (7, [1e300, 0.0])])
    fit = fit_whitening(rows)
    got = {r.vec_id: r for r in whitened(rows, fit).collect()}
    assert set(got) == {1, 2, 3, None} and fit.n == 3 and fit.error < 1e-9
    assert got[1].deviation == (3 * 64 * 2**45) ** 2 and len(got[1].whitened) == 1
    assert abs(got[1].whitened[0]) == pytest.approx(math.sqrt(1.5)) and got[3] [1:] == got[None][1:]
    same = make([(1, [2.0, 2.0]), (2, [2.0, 2.0])])
    assert [(r.whitened, r.deviation) for r in whitened(same, fit_whitening(same)).collect()] == [([], 0), ([], 0)]
