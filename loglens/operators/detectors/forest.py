"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) fitted per run.

Fitting: each tree needs ``psi = min(max_samples, n)`` of the run's ``n``
training rows.  Every row draws a hash per tree and goes to the trees where
it is small enough, a few more than needed; a tree then keeps the rows with
its ``psi`` smallest hashes, which is a uniform sample of all rows.  The rows
that reach a run's task number a little over ``trees * psi``, however long the
run is; there the trees grow together with NumPy.

Scoring: trees are kept as one row per (run, tree) of node arrays; every
distinct vector is pushed through all trees in a salted co-grouped task.
The raw score is ``2 ** (-mean path length / c(psi))``; the detector score
subtracts the ``1 - contamination`` quantile of the training rows' raw
scores, so positive means anomalous.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.constants import CONTAMINATION, FEATURE_COLUMNS
from loglens.session import materialize
from loglens.operators.detectors.vectors import distinct_vectors, salted, unit
from loglens.operators.ordered import weighted_quantile
from loglens.sources.tables import dealt

EULER_GAMMA = 0.5772156649


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """``c(m)``: mean path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out = np.where(m == 2, 1.0, out)
    big = m > 2
    mm = np.where(big, m, 3.0)
    out = np.where(big, 2.0 * (np.log(mm - 1.0) + EULER_GAMMA) - 2.0 * (mm - 1.0) / mm, out)
    return out


def grow_forest(samples: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict:
    """Grow every tree of a forest together, one depth level per step.

    ``samples`` has shape (trees, psi, features): each tree's own sample.
    Nodes of all trees share one id space (tree t's root is node t); the
    nodes of each level get consecutive ids.  At each level every open node
    picks a uniformly random feature that is not constant in it and a
    uniform cut between that feature's minimum and maximum; rows at or below
    the cut go left.  A node becomes a leaf at the depth limit, with one row
    or fewer, or when all its features are constant; its value is
    ``depth + c(rows)``.
    """
    trees, psi, dims = samples.shape
    x = samples.reshape(trees * psi, dims)
    node_of = np.repeat(np.arange(trees), psi)
    parts: dict[str, list[np.ndarray]] = {k: [] for k in ("feature", "threshold", "left", "right", "value")}
    level_start, count = 0, trees
    for depth in range(max_depth + 1):
        if count == 0:
            break
        local_all = node_of - level_start
        rows = np.flatnonzero((node_of >= 0) & (local_all >= 0) & (local_all < count))
        local = local_all[rows]
        sizes = np.bincount(local, minlength=count)
        order = rows[np.argsort(local, kind="stable")]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        filled = sizes > 0
        lo = np.zeros((count, dims))
        hi = np.zeros((count, dims))
        if filled.any():
            sorted_rows = x[order]
            lo[filled] = np.minimum.reduceat(sorted_rows, starts[filled], axis=0)
            hi[filled] = np.maximum.reduceat(sorted_rows, starts[filled], axis=0)
        candidates = hi > lo
        split = (sizes > 1) & candidates.any(axis=1) & (depth < max_depth)
        # A uniformly random non-constant feature per node, then a uniform cut.
        draw = rng.random((count, dims))
        draw[~candidates] = -1.0
        f = np.argmax(draw, axis=1)
        span_lo = lo[np.arange(count), f]
        span_hi = hi[np.arange(count), f]
        cut = span_lo + rng.random(count) * (span_hi - span_lo)
        go_left = x[rows, f[local]] <= cut[local]
        left_n = np.bincount(local, weights=go_left.astype(float), minlength=count)
        # Rounding can leave every row on one side; then cut at the minimum instead.
        one_sided = split & ((left_n == 0) | (left_n == sizes))
        if one_sided.any():
            cut = np.where(one_sided, span_lo, cut)
            go_left = x[rows, f[local]] <= cut[local]
        next_id = level_start + count
        k = np.cumsum(split) - 1
        child_left = np.where(split, next_id + 2 * k, -1)
        child_right = np.where(split, next_id + 2 * k + 1, -1)
        parts["feature"].append(np.where(split, f, -1))
        parts["threshold"].append(np.where(split, cut, 0.0))
        parts["left"].append(child_left)
        parts["right"].append(child_right)
        parts["value"].append(np.where(split, 0.0, depth + average_path_length(sizes.astype(float))))
        moving = split[local]
        node_of[rows[moving]] = np.where(
            go_left[moving], child_left[local[moving]], child_right[local[moving]]
        )
        node_of[rows[~moving]] = -1
        level_start, count = next_id, int(2 * split.sum())
    out = {k: np.concatenate(v) for k, v in parts.items()}
    out["trees"] = trees
    return out


def forest_path_lengths(x: np.ndarray, forest: dict) -> np.ndarray:
    """Mean path length of every row of ``x`` over all trees of a forest."""
    feature = np.asarray(forest["feature"], dtype=np.int64)
    threshold = np.asarray(forest["threshold"], dtype=float)
    left = np.asarray(forest["left"], dtype=np.int64)
    right = np.asarray(forest["right"], dtype=np.int64)
    value = np.asarray(forest["value"], dtype=float)
    trees = int(forest["trees"])
    node = np.tile(np.arange(trees), (len(x), 1))
    rows = np.arange(len(x))[:, None]
    while True:
        f = feature[node]
        active = f >= 0
        if not active.any():
            break
        go_left = x[np.broadcast_to(rows, node.shape), np.where(active, f, 0)] <= threshold[node]
        node = np.where(active, np.where(go_left, left[node], right[node]), node)
    return value[node].mean(axis=1)


FOREST_SCHEMA = [
    "psi long",
    "trees int",
    "feature array<long>",
    "threshold array<double>",
    "left array<long>",
    "right array<long>",
    "value array<double>",
]


def fit_isolation_forest(
    frame: DataFrame,
    keys: Sequence[str] = ("run_id",),
    trees: int = 100,
    max_samples: int = 256,
    bootstrap: bool = False,
    seed: int = 42,
    train_flag: str = "is_train",
    features: Sequence[str] = FEATURE_COLUMNS,
    row_keys: Sequence[str] = ("ip", "window"),
) -> DataFrame:
    """Fit one forest per run on its training rows; one output row per run with the node arrays."""
    keys = list(keys)
    train = frame.where(F.col(train_flag))
    sizes = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # Six standard deviations above psi rows per tree: a tree short of rows is practically impossible.
    bar = F.lit(max_samples + 6.0 * math.sqrt(max_samples)) / F.col("_n")
    rid = F.xxhash64(F.lit(seed), *keys, *row_keys)
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: F.struct(t.alias("tree"), unit(F.xxhash64(F.col("_rid"), t)).alias("draw"))
    )
    # A small file of rows would be read, and all its draws made, by a single task.
    drawn = (
        dealt(train, *keys, *row_keys)
        .join(sizes, keys)
        .withColumn("_rid", rid)
        .withColumn("_at", F.filter(draws, lambda d: d["draw"] < bar))
        .where(F.size("_at") > 0)
        .select(*keys, "_n", "_rid", F.col("_at.tree").alias("tree"), F.col("_at.draw").alias("draw"), *[F.col(f).cast("double").alias(f) for f in features])
    )
    key_types = {k: frame.schema[k].dataType.simpleString() for k in keys}
    feats = list(features)
    schema = ", ".join([f"{k} {key_types[k]}" for k in keys] + FOREST_SCHEMA)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        # A row comes once, with all trees it goes to.
        row_of = np.repeat(np.arange(len(pdf)), pdf["tree"].map(len))
        tree, draw = np.concatenate(pdf["tree"].to_numpy()), np.concatenate(pdf["draw"].to_numpy())
        order = np.lexsort((pdf["_rid"].to_numpy()[row_of], draw, tree))
        x = pdf[feats].to_numpy(dtype=float)[row_of[order]]
        n = int(pdf["_n"].iloc[0])
        psi = int(min(max_samples, n))
        depth = int(math.ceil(math.log2(max(psi, 2))))
        key_vals = [pdf[k].iloc[0] for k in keys]
        rng = np.random.default_rng([seed, zlib.crc32("|".join(str(v) for v in key_vals).encode("utf-8"))])
        starts = np.searchsorted(tree[order], np.arange(trees))
        idx = starts[:, None] + np.arange(psi)
        if bootstrap:
            # Which of psi draws from all n rows coincide; the distinct ones are the tree's first rows.
            picks = [np.unique(rng.integers(0, n, psi), return_inverse=True)[1] for _ in range(trees)]
            idx = starts[:, None] + np.stack(picks)
        forest = grow_forest(x[idx], rng, depth)
        row = {k: v for k, v in zip(keys, key_vals)}
        row.update(
            psi=psi,
            trees=trees,
            feature=forest["feature"].tolist(),
            threshold=forest["threshold"].tolist(),
            left=forest["left"].tolist(),
            right=forest["right"].tolist(),
            value=forest["value"].tolist(),
        )
        return pd.DataFrame([row])

    return drawn.groupBy(*keys).applyInPandas(fit, schema)


def score_vectors(vectors: DataFrame, forest: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Raw isolation score ``2 ** (-mean path / c(psi))`` of each distinct vector (``vid``, ``raw``)."""
    keys = list(keys)
    vec, rep = salted(vectors.select(*keys, "vid", "x"), forest, keys)
    key_types = {k: vectors.schema[k].dataType.simpleString() for k in keys}
    schema = ", ".join([f"{k} {key_types[k]}" for k in keys] + ["vid long", "raw double"])

    def score(vpdf: pd.DataFrame, mpdf: pd.DataFrame) -> pd.DataFrame:
        if vpdf.empty or mpdf.empty:
            return pd.DataFrame(columns=[*keys, "vid", "raw"])
        x = np.stack(vpdf["x"].to_numpy()).astype(float)
        model = mpdf.iloc[0]
        mean = np.zeros(len(x))
        for start in range(0, len(x), 4096):
            mean[start : start + 4096] = forest_path_lengths(x[start : start + 4096], model)
        psi = float(model["psi"])
        norm = float(average_path_length(psi)) if psi > 1 else 1.0
        out = vpdf[[*keys, "vid"]].copy()
        out["raw"] = np.power(2.0, -mean / norm)
        return out

    g = [*keys, "salt"]
    return vec.groupBy(*g).cogroup(rep.groupBy(*g)).applyInPandas(score, schema)


def contamination_offsets(
    raw: DataFrame,
    vectors: DataFrame,
    keys: Sequence[str],
    contamination: float = CONTAMINATION,
    weight_col: str = "train_weight",
) -> DataFrame:
    """Per run, the ``1 - contamination`` quantile (linear) of training rows' raw scores."""
    keys = list(keys)
    train = raw.join(vectors.select(*keys, "vid", weight_col), [*keys, "vid"]).where(F.col(weight_col) > 0)
    return weighted_quantile(train, keys, "raw", weight_col, 1.0 - contamination, "offset")


def isolation_forest_scores(
    frame: DataFrame,
    keys: Sequence[str] = ("run_id",),
    trees: int = 100,
    bootstrap: bool = False,
    contamination: float = CONTAMINATION,
    seed: int = 42,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Per distinct vector of each run: ``raw``, the run's ``offset``, ``score = raw - offset``, ``y_pred``."""
    keys = list(keys)
    vectors = materialize(distinct_vectors(frame, keys, features))
    forest = fit_isolation_forest(frame, keys, trees=trees, bootstrap=bootstrap, seed=seed, features=features)
    raw = materialize(score_vectors(vectors, forest, keys))
    offsets = contamination_offsets(raw, vectors, keys, contamination)
    scored = raw.join(offsets, keys)
    return scored.select(
        *keys,
        "vid",
        "raw",
        "offset",
        (F.col("raw") - F.col("offset")).alias("score"),
        (F.col("raw") - F.col("offset") > 0).cast("int").alias("y_pred"),
    )
