"""Whitening against plain numpy, exact integers, and eigenvectors known beforehand."""

from __future__ import annotations

import numpy as np
import pytest

from feedgate.llm.whitening import refined_axes, whiten


def plain(vectors):
    x = np.floor(np.array(vectors, float) * 1024).astype(np.int64) + 100_000
    n, away = len(x), len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh((away / n).T @ (away / n) / n)
    order = np.argsort(-values)
    return (away ** 2).sum(axis=1), away / n @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_vectors_are_whitened(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(300, 5)) * [9, 5, 3, 2, 1] + rng.normal(size=5)).astype(np.float32).tolist()
    bad = [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0], [1e20] * 5]
    rows = [(i, v, 1.0) for i, v in enumerate([*good, good[0], *bad])] + [(None, good[1], 1.0)]
    table = spark.createDataFrame(rows, "id bigint, v array<float>, whitened double").repartition(3)
    found = whiten(table, "id", "v", components=4).collect()
    deviation, whitened, explained = plain([*good, good[0], good[1]])
    by_row = {(-1 if r.id is None else r.id, r.component): r for r in found}
    assert len(found) == len(by_row) == 302 * 4
    signs = [np.sign(by_row[0, k + 1].whitened * whitened[0, k]) for k in range(4)]
    for place, i in enumerate([*range(301), -1]):
        for k in range(4):
            r = by_row[i, k + 1]
            assert (r.n, int(r.deviation)) == (302, deviation[place])
            assert r.whitened == pytest.approx(signs[k] * whitened[place, k], abs=1e-9)
            assert r.explained == pytest.approx(explained[k], rel=1e-9)
            assert r.identity_error < 1e-9


def test_few_equal_and_no_vectors(spark):
    schema = "id bigint, v array<double>"
    assert whiten(spark.createDataFrame([], schema), "id", "v").collect() == []
    assert whiten(spark.createDataFrame([(1, None)], schema), "id", "v").collect() == []
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema), "id", "v").collect()
    assert {(r.id, r.component, int(r.deviation), r.whitened, r.explained) for r in same} == {
        (i, k, 0, 0.0, 0.0) for i in (1, 2) for k in (1, 2)}
    line = whiten(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], schema), "id", "v").collect()
    assert sorted((r.component, round(abs(r.whitened), 9)) for r in line) == [(1, 1.0), (1, 1.0), (2, 0.0), (2, 0.0)]


@pytest.mark.parametrize("values", [
    np.linspace(1, 100, 40), [1000, 1000 - 1e-3, 999, 500, 500 - 1e-7, 3, 2, 1e-3], np.exp(-np.arange(30) / 3), [4.0, 4.0, 1.0]])
def test_axes_are_exact_for_clustered_eigenvalues(values):
    values = np.array(sorted(values, reverse=True), np.longdouble)
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn @ (1.5 * np.eye(len(values)) - 0.5 * turn.T @ turn)
    matrix = (turn * values) @ turn.T
    found, axes = refined_axes((matrix + matrix.T) / 2)
    assert np.abs(found - values.astype(float)).max() <= 1e-15 * float(values[0])
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-14
    gaps = np.abs(np.diff(values.astype(float))).min()
    if gaps:
        match = np.abs((axes * turn.astype(float)).sum(axis=0))
        assert np.abs(match - 1).max() < 1e-12
