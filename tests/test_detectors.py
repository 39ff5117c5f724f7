"""Learned detectors against brute-force references and planted outliers."""

from __future__ import annotations

import numpy as np
import pytest

from loglens.constants import FEATURE_COLUMNS
from loglens.operators.detectors.forest import isolation_forest_scores
from loglens.operators.detectors.lof import lof_scores
from loglens.operators.detectors import lof, svm
from loglens.operators.detectors.svm import ocsvm_scores, solve_one_class
from loglens.operators.detectors.vectors import with_row_vector_id


def _frame(spark, x, is_train, run_id=1):
    rows = []
    for i, (v, t) in enumerate(zip(x, is_train)):
        rows.append((run_id, f"ip{i}", i, bool(t), *[float(a) for a in v]))
    schema = "run_id long, ip string, window long, is_train boolean, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def _by_row(spark, frame, vec_scores):
    rows = with_row_vector_id(frame, ["run_id"]).join(vec_scores, ["run_id", "vid"]).select("window", "raw", "score", "y_pred")
    return {r.window: r for r in rows.collect()}


def brute_lof(train: np.ndarray, queries: np.ndarray, k: int):
    """Textbook novelty-mode LOF with every training row kept separately."""
    d_tt = np.sqrt(((train[:, None, :] - train[None, :, :]) ** 2).sum(-1))
    n = len(train)
    kdist = np.empty(n)
    nbrs = []
    for i in range(n):
        order = [j for j in np.argsort(d_tt[i], kind="stable") if j != i][:k]
        nbrs.append(order)
        kdist[i] = d_tt[i, order[-1]]
    lrd = np.array([1.0 / (np.mean(np.maximum(kdist[o], d_tt[i, o])) + 1e-10) for i, o in enumerate(nbrs)])
    train_lof = np.array([np.mean(lrd[o]) / lrd[i] for i, o in enumerate(nbrs)])
    out = []
    for q in queries:
        d = np.sqrt(((train - q) ** 2).sum(-1))
        o = np.argsort(d, kind="stable")[:k]
        lrd_q = 1.0 / (np.mean(np.maximum(kdist[o], d[o])) + 1e-10)
        out.append(np.mean(lrd[o]) / lrd_q)
    return np.array(out), np.percentile(train_lof, 70)


def test_lof_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 13))
    x = np.vstack([base, base[:5], base[:2], rng.normal(size=(8, 13)) * 3 + 4])  # repeated rows and outliers
    is_train = [True] * 37 + [False] * 8
    frame = _frame(spark, x, is_train)
    got = _by_row(spark, frame, lof_scores(frame, ["run_id"], block=7))
    k = max(2, min(20, 37 - 1))
    expect, offset = brute_lof(x[:37], x, k)
    for i in range(len(x)):
        assert got[i].raw == pytest.approx(expect[i], rel=1e-6)
        assert got[i].score == pytest.approx(expect[i] - offset, rel=1e-6, abs=1e-9)


def test_isolation_forest_planted_outliers_and_determinism(spark):
    rng = np.random.default_rng(5)
    normal = rng.normal(size=(400, 13))
    outliers = rng.normal(size=(5, 13)) + 8
    x = np.vstack([normal, outliers])
    frame = _frame(spark, x, [True] * 400 + [False] * 5)
    scores = _by_row(spark, frame, isolation_forest_scores(frame, ["run_id"]))
    ranked = sorted(scores, key=lambda w: -scores[w].score)
    assert set(ranked[:5]) == set(range(400, 405))
    flagged = sum(scores[i].y_pred for i in range(400)) / 400
    assert flagged == pytest.approx(0.3, abs=0.01)
    again = _by_row(spark, frame.repartition(7), isolation_forest_scores(frame.repartition(7), ["run_id"]))
    assert all(scores[i].score == pytest.approx(again[i].score) for i in scores)


def test_one_class_dual_optimality():
    rng = np.random.default_rng(9)
    x = rng.normal(size=(60, 4))
    w = rng.integers(1, 4, size=60).astype(float)
    nu, gamma = 0.3, 0.25
    a, rho = solve_one_class(x, w, nu, gamma)
    assert a.sum() == pytest.approx(nu * w.sum())
    assert np.all(a >= -1e-12) and np.all(a <= w + 1e-12)
    q = np.exp(-gamma * ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    g = q @ a
    free = (a > 1e-9) & (a < w - 1e-9)
    assert np.all(np.abs(g[free] - rho) < 2e-3)
    assert np.all(g[a <= 1e-9] >= rho - 2e-3)
    assert np.all(g[a >= w - 1e-9] <= rho + 2e-3)


def test_ocsvm_planted_outlier(spark):
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(size=(80, 13)), rng.normal(size=(1, 13)) + 10])
    frame = _frame(spark, x, [True] * 80 + [False])
    scores = _by_row(spark, frame, ocsvm_scores(frame, ["run_id"]))
    assert scores[80].y_pred == 1
    assert scores[80].score == max(r.score for r in scores.values())


def test_decomposed_dual_reaches_the_same_optimum(spark, monkeypatch):
    """Run 1 is solved in rounds of 60 vectors, the small run 2 in one go, and both as if each were alone."""
    rng = np.random.default_rng(13)
    rows = [(run, str(i), i, True, *map(float, rng.integers(0, 5, 13))) for run, n in ((1, 220), (2, 30)) for i in range(n)]
    columns = ", ".join(f"{f} double" for f in FEATURE_COLUMNS)
    frame = spark.createDataFrame(rows, f"run_id long, ip string, window long, is_train boolean, {columns}")
    whole = {(r.run_id, r.vid): r.score for r in ocsvm_scores(frame).collect()}
    monkeypatch.setattr(svm, "WHOLE", 40)
    monkeypatch.setattr(svm, "WORKING", 60)
    monkeypatch.setattr(svm, "SUPPORT_PER_TASK", 50)
    monkeypatch.setattr(svm, "VECTORS_PER_TASK", 150)
    parts = {(r.run_id, r.vid): r.score for r in ocsvm_scores(frame).collect()}
    assert parts.keys() == whole.keys()
    assert max(abs(parts[k] - whole[k]) for k in whole) < 5e-3
    assert all(parts[k] == pytest.approx(whole[k], abs=1e-9) for k in whole if k[0] == 2)


def test_lof_ties_and_skipped_blocks(spark, monkeypatch):
    """On a grid most distances tie; the smaller vector is nearer, and few pairs of blocks are compared."""
    rng = np.random.default_rng(3)
    x = np.zeros((600, 13))
    x[:, 0], x[:, 1] = rng.integers(0, 2000, 600), rng.integers(0, 3, 600)
    rows = np.lexsort(x.T[::-1])
    x = x[rows]  # in ascending order, so that a stable sort takes the smaller of two equally near rows first
    compared = []
    monkeypatch.setattr(lof, "_far_apart", lambda *args, f=lof._far_apart: compared.append(f(*args)) or compared[-1])
    frame = _frame(spark, x, [True] * 600)
    scores = _by_row(spark, frame, lof_scores(frame, ["run_id"], block=20))
    expect, offset = brute_lof(x, x, 20)
    assert max(abs(scores[i].raw - expect[i]) for i in range(600)) < 1e-6
    assert compared[0].count() < 30 * 29 / 3
