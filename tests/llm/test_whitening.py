"""Whitened vectors against NumPy on the same small table."""

from __future__ import annotations

import math

import numpy as np
import pytest

from contrail.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, row string, x int"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: correlated entries, repeated rows, a very frequent vector, and rows that cannot be used."""
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6))).astype("float32").tolist()
    odd = [None, [1.0, None] + [0.0] * 4, [math.nan] * 6, [math.inf] + [0.0] * 5]
    return good + good[:5] + [good[7]] * 40 + odd


def test_components_equal_numpy(spark, vectors):
    df = spark.createDataFrame([(i, v, "r", 0) for i, v in enumerate(vectors)], SCHEMA).repartition(4)
    got = {r["vec_id"]: r for r in whitening.whiten(df, components=4, block_rows=8).collect()}
    read = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in enumerate(vectors[:-4])}
    fit = sorted({tuple(x) for x in read.values()})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[n * a - s for a, s in zip(x, sums)] for x in fit], float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert got.keys() == read.keys()
    signs = None
    for i, x in read.items():
        far = [n * a - s for a, s in zip(x, sums)]
        want = np.array(far) / n @ axes[:, :4] / np.sqrt(values[:4])
        signs = np.sign(want * got[i]["whitened"]) if signs is None else signs  # either sign, the same for all rows
        assert np.allclose(got[i]["whitened"], want * signs, atol=1e-9)
        assert (got[i]["n"], got[i]["deviation"]) == (n, sum(d * d for d in far))
    assert np.allclose(got[0]["explained"], values[:4] / values.sum()) and got[0]["identity_error"] < 1e-9


def test_nothing_to_tell_apart(spark, vectors):
    same = spark.createDataFrame([(i, vectors[0], "r", 0) for i in range(3)], SCHEMA)
    assert [(r["n"], r["deviation"], r["whitened"]) for r in whitening.whiten(same).collect()] == [(1, 0, [])] * 3
    assert whitening.whiten(same.limit(0)).count() == 0
