"""Whitening against numpy's own decomposition and exact sums of Python integers."""

import numpy as np
import pytest

from tarmac.llm import whitening

SHAPE = "vec_id long, vector array<bigint>, n long, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 7, "mine") for i, v in enumerate(vectors)], SHAPE).repartition(5)


def check(rows, vectors, relative=1e-9):
    """Compare with the eigenvectors of the distinct vectors' covariance."""
    fit = np.array(sorted(set(map(tuple, vectors))), dtype=float)
    centred = fit - fit.mean(axis=0)
    _, sizes, lines = np.linalg.svd(centred, full_matrices=False)
    total = (sizes ** 2).sum()
    sums = [sum(int(v[k]) for v in set(map(tuple, vectors))) for k in range(len(vectors[0]))]
    k = min(4, len(vectors[0]))
    assert len(rows) == k * len(vectors)
    signs = {}
    for r in rows:
        x, c = vectors[r["vec_id"]], r["component"] - 1
        assert r["n"] == len(fit)
        assert r["deviation"] == sum((len(fit) * a - s) ** 2 for a, s in zip(x, sums))
        assert r["explained"] == pytest.approx(sizes[c] ** 2 / total, rel=1e-9)
        want = (np.array(x, dtype=float) - fit.mean(axis=0)) @ lines[c] / (sizes[c] / np.sqrt(len(fit)))
        if abs(want) > 1e-3:
            signs.setdefault(c, np.sign(want * r["whitened"]))
        assert r["whitened"] * signs.get(c, 1) == pytest.approx(want, rel=relative, abs=relative)
        assert r["identity_error"] < 1e-9


def test_equals_a_full_decomposition_with_repeats(spark):
    rng = np.random.default_rng(3)
    made = rng.normal(size=(400, 9)) @ np.diag([90, 60, 40, 30, 20, 10, 5, 3, 2]) @ rng.normal(size=(9, 9))
    vectors = np.floor(made).astype(int).tolist()
    vectors += [vectors[0]] * 150
    check(whitening.whiten(table(spark, vectors)).collect(), vectors)


def test_columns_that_depend_on_each_other_or_stay_constant(spark):
    rng = np.random.default_rng(4)
    made = np.floor(rng.normal(size=(200, 5)) * [1e6, 1e3, 300, 40, 9]).astype(int)
    vectors = np.hstack([made, made[:, :1], np.full((200, 1), 12)]).tolist()
    check(whitening.whiten(table(spark, vectors)).collect(), vectors, 1e-6)


def test_large_offsets_keep_their_precision(spark):
    rng = np.random.default_rng(5)
    vectors = (np.floor(rng.normal(size=(100, 3)) * [50, 20, 9]).astype(int) + 10 ** 15).tolist()
    found = whitening.whiten(table(spark, vectors)).collect()
    near = whitening.whiten(table(spark, [[c - 10 ** 15 for c in v] for v in vectors])).collect()
    assert len(found) == 300
    for a, b in zip(sorted(found), sorted(near)):
        assert a["deviation"] == b["deviation"] and abs(a["whitened"]) == pytest.approx(abs(b["whitened"]), abs=1e-9)


def test_few_odd_and_missing_vectors(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [None, []])).count() == 0
    same = whitening.whiten(table(spark, [[3, 4], [3, 4], None, [1], [3, 4]])).collect()
    assert {(r["vec_id"], r["component"], r["n"], r["deviation"], r["whitened"]) for r in same} == {
        (i, c, 1, 0, None) for i in (0, 1, 4) for c in (1, 2)}


def test_deviations_beyond_a_long_are_null():
    centre = whitening.Centre(10, (0, 0))
    x = np.array([[1, 2], [2 ** 40, 1], [303_700_049, 0], [303_700_050, 0]])
    assert centre.deviation(x) == [500, None, 3_037_000_490 ** 2, None]
