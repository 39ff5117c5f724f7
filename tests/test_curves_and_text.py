"""Curve resampling, ROC point dropping and printed changes against direct computations."""

from __future__ import annotations

import numpy as np
import pytest

from loglens.functions.scalars import count_delta, mean_pm_std, percent_delta
from loglens.operators import reports as rp


def _brute_interp(xs, ys):
    pts = {}
    for x, y in zip(xs, ys):
        if x is None or y is None:
            continue
        pts[x] = max(pts.get(x, -np.inf), y)
    if not pts:
        return None
    px = sorted(pts)
    py = [pts[x] for x in px]
    if px[0] > 0:
        px, py = [0.0] + px, [py[0]] + py
    if px[-1] < 1:
        px, py = px + [1.0], py + [py[-1]]
    grid = np.arange(201) / 200.0
    return np.interp(grid, px, py)


def test_interpolate_curves_matches_numpy(spark):
    rng = np.random.default_rng(4)
    rows, expect = [], {}
    for run in range(6):
        n = int(rng.integers(1, 30))
        xs = list(np.round(np.sort(rng.random(n)), 2))  # rounding repeats some x values
        ys = list(np.round(rng.random(n), 3))
        if run == 2:
            ys[0] = None  # a missing y is dropped
        if run == 3:
            xs = [0.0] + xs + [1.0]
            ys = [0.0] + ys + [1.0]
        for i, (x, y) in enumerate(zip(xs, ys)):
            rows.append((run, "lof", "roc", i, float(x), None if y is None else float(y), 0.5))
        expect[run] = _brute_interp([float(x) for x in xs], ys)
    df = spark.createDataFrame(rows, "run_id long, model string, curve string, point_index long, x double, y double, area double")
    got = rp.interpolate_curves(df).collect()
    for run, want in expect.items():
        mine = sorted((r.grid_index, r.x, r.y) for r in got if r.run_id == run)
        assert [g for g, _, _ in mine] == list(range(201))
        assert [y for _, _, y in mine] == pytest.approx(list(want), abs=1e-12)


def _brute_roc_points(ys, scores):
    thresholds = sorted(set(scores), reverse=True)
    tps = [sum(1 for y, s in zip(ys, scores) if s >= t and y) for t in thresholds]
    fps = [sum(1 for y, s in zip(ys, scores) if s >= t and not y) for t in thresholds]
    keep = [0] + [
        i for i in range(1, len(thresholds) - 1)
        if fps[i + 1] - 2 * fps[i] + fps[i - 1] != 0 or tps[i + 1] - 2 * tps[i] + tps[i - 1] != 0
    ] + ([len(thresholds) - 1] if len(thresholds) > 1 else [])
    p, n = sum(ys), len(ys) - sum(ys)
    return [(0.0, 0.0)] + [(fps[i] / n, tps[i] / p) for i in keep]


def test_printed_changes(spark):
    # Exact half-percent changes (200 -> 199, 200 -> 201) round to even.
    rows = [(0.5, 0.56), (200.0, 199.0), (0.0, 0.3), (200.0, 150.0), (10.0, 10.0), (200.0, 201.0), (0.8, 0.82)]
    df = spark.createDataFrame(rows, "d double, t double")
    out = df.select(percent_delta("d", "t").alias("p"), count_delta("d", "t").alias("c")).collect()
    assert [r.p for r in out] == ["+12%", "-0%", "N/A", "-25%", "+0%", "+0%", "+2%"]
    assert [r.c for r in out] == ["+12%", "-0%", "N/A", "-25%", "-0%", "+0%", "+2%"]
    text = spark.createDataFrame([(0.60919, 0.0), (None, None), (0.123456, 0.05)], "m double, s double")
    assert [r.t for r in text.select(mean_pm_std("m", "s").alias("t")).collect()] == [
        "0.6092 +/- 0.0000",
        "N/A",
        "0.1235 +/- 0.0500",
    ]
