"""Whitening against plain numpy over all rows. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import whitening


def vectors(seed=1, rows=300, size=5):
    draw = np.random.default_rng(seed)
    out = (draw.normal(size=(rows, size)) @ draw.normal(size=(size, size))).astype("f4").astype(float).tolist()
    return out + [out[0]] * 150  # a third of all rows are copies


@pytest.mark.parametrize("count_copies", [True, False])
@pytest.mark.parametrize("frequent", [100_000, 2])
def test_whitened_vectors_equal_numpy(spark, monkeypatch, count_copies, frequent):
    """With two frequent vectors at most, the copies are broadcast and the rest is shuffled."""
    monkeypatch.setattr("tessera.llm.common.FREQUENT_KEYS", frequent)
    good = vectors()
    bad = [None, [None] * 5, [1.0, float("nan"), 0.0, 0.0, 0.0], [float("inf")] + [0.0] * 4, [1.0, 2.0], [], [1e30] * 5]
    rows = spark.createDataFrame(list(enumerate(good + bad)), "vec_id bigint, v array<double>") \
        .select("*", F.lit("old").alias("N"), F.lit("kept").alias("copies"), F.lit("kept").alias("vector_key"))
    got = whitening.whiten(whitening.on_grid(rows, "v", 1024, 100_000), "v", 3, count_copies).orderBy("vec_id").collect()
    x = np.floor(np.array(good) * 1024).astype(int) + 100_000
    assert [r.vec_id for r in got] == list(range(len(good))) and {r.copies for r in got} == {"kept"}
    assert [r.v for r in got] == x.tolist()
    fitted = x if count_copies else np.unique(x, axis=0)
    total, n = fitted.sum(axis=0), len(fitted)
    assert {r.n for r in got} == {n}
    assert [r.deviation for r in got] == [sum(int(d) ** 2 for d in n * v - total) for v in x]
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    order = np.argsort(-values)[:3]
    whole = (x - total / n) @ axes[:, order] / np.sqrt(values[order])
    mine = np.array([r.whitened for r in got])
    assert np.allclose(np.abs(mine), np.abs(whole), atol=1e-8)
    assert np.allclose(got[0].explained, values[order] / values.sum())
    assert got[0].identity_error < 1e-9


def test_equal_vectors_no_vectors_and_too_large_deviations(spark):
    same = spark.createDataFrame([(i, [7, 8]) for i in range(4)], "vec_id int, v array<bigint>")
    rows = whitening.whiten(same, "v").collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in rows] == [(0, [None, None], [0.0, 0.0], None)] * 4
    assert whitening.whiten(same.limit(0), "v").collect() == []
    far = spark.createDataFrame([(0, [0, 0]), (1, [2 ** 33, 1])], "vec_id int, v array<bigint>")
    assert {r.deviation for r in whitening.whiten(far, "v").collect()} == {None}
