"""Whitening against a direct eigendecomposition, on made-up vectors."""

import numpy as np
import pytest

from custlens.llm import whitening as wt

VECTORS = "vec_id BIGINT, vector ARRAY<DOUBLE>, whitened STRING"


def table(spark, rows):
    return spark.createDataFrame([(i, v, None) for i, v in enumerate(rows)], VECTORS).drop("whitened").repartition(3)


@pytest.mark.parametrize("smallest", [1, 1e-5])
def test_components_are_eigenvectors(spark, smallest):
    """The offset is far larger than the spread, and the directions' variances far apart."""
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(400, 6)) * np.geomspace(30, 30 * smallest, 6) @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 1e6
    df = table(spark, rows.tolist())
    model = wt.fit_whitening(df, components=4)
    centred = rows - rows.mean(0)
    _, spread, axes = np.linalg.svd(centred, full_matrices=False)
    assert model.variances == pytest.approx(spread[:4] ** 2 / 400, rel=1e-9)
    assert model.total_variance == pytest.approx((centred**2).sum() / 400)
    wanted = centred @ axes[:4].T / spread[:4] * 20
    got = np.array([r.whitened for r in wt.whiten(df, model).orderBy("vec_id").collect()])
    signs = np.sign((got * wanted).sum(0))
    assert np.abs(got * signs - wanted).max() < 1e-6
    assert wt.identity_error(df, model) < 1e-6


def test_directions_without_variance_are_left_out(spark):
    rng = np.random.default_rng(3)
    flat = rng.normal(size=(50, 2)) @ rng.normal(size=(2, 5))
    df = table(spark, flat.tolist())
    model = wt.fit_whitening(df)
    assert len(model.variances) == 2 and wt.identity_error(df, model) < 1e-6
    same = wt.fit_whitening(table(spark, [[1.0, 2.0]] * 4))
    assert len(same.variances) == 0 and same.rows == 4


def test_broken_vectors_are_left_out(spark):
    rows = [[1.0, 2.0], [1.0, None], None, [float("nan"), 1.0], [float("-inf"), 1.0], [], [1.0], [3.0, 1.0], [3.0, 1.0]]
    kept = wt.usable_vectors(table(spark, rows)).collect()
    assert sorted(r.vec_id for r in kept) == [0, 7, 8]
    assert wt.fit_whitening(wt.usable_vectors(table(spark, []))) is None


def test_squared_deviation_is_exact(spark):
    rows = [[1_000_000 + 7 * i, 999_999 - i * i] for i in range(30)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id BIGINT, vector ARRAY<BIGINT>")
    sums = [sum(r[k] for r in rows) for k in (0, 1)]
    for r in df.select("vec_id", wt.squared_deviation("vector", 30, sums).alias("off")).collect():
        assert r.off == sum((30 * x - s) ** 2 for x, s in zip(rows[r.vec_id], sums))
