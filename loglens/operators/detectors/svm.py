"""One-class SVM (Schölkopf et al., 2001) with an RBF kernel, per run.

Features are standardised against the run's training rows.  ``gamma`` is
``1 / (13 * variance of all standardised training cells)`` (1 when that
variance is 0).  The dual

    minimise  a'Qa / 2   subject to  0 <= a_i <= w_i,  sum(a) = nu * n

is solved over the run's distinct training vectors, ``w_i`` being a vector's
row count: copies of one vector have identical kernel rows, so their
multipliers can be summed without changing the optimum.  The solver is
sequential minimal optimisation with the maximal-violating pair and
tolerance 1e-3 (Chang and Lin, LIBSVM).

A run of up to ``WHOLE`` distinct vectors is solved in one task.  A larger one
is decomposed (Joachims, 1998): the multipliers and gradients of all its vectors
stay in a table, and in every round one task solves the dual for the ``WORKING``
worst violators alone, after which all gradients are brought up to date.  Both
ways end at the same optimum, and no task holds a whole large run.  The score is
``rho - sum_i a_i K(x_i, x)``: positive outside the boundary, anomalous at >= 0.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.constants import CONTAMINATION, FEATURE_COLUMNS
from loglens.operators.detectors.vectors import VECTORS_PER_TASK, distinct_vectors
from loglens.operators.drift import standardize_params
from loglens.operators.ordered import running_totals
from loglens.session import materialize, work_path
from loglens.sources.tables import written


def rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    d2 = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
    return np.exp(-gamma * np.maximum(d2, 0.0))


# Distinct training vectors of a run that one task solves at once; their kernel matrix takes 128 MB.
WHOLE = 4000
# Vectors that one task solves in a round of a larger run.
WORKING = 2000
TOLERANCE = 1e-3
# Steps after which a task passes on what it has reached, which is feasible at any time.
STEPS = 1_000_000
# Support vectors compared with ``VECTORS_PER_TASK`` others in one task.
SUPPORT_PER_TASK = 16384
EPS = 1e-12


def improve(q: np.ndarray, a: np.ndarray, cap: np.ndarray, g: np.ndarray, tol: float = TOLERANCE, steps: int = STEPS) -> float:
    """Move ``a`` towards the optimum of the dual with kernel matrix ``q``, keeping its sum; ``g`` is its gradient.

    Both arrays are changed in place.  Returns the largest violation found at the start.
    """
    first = None
    for _ in range(steps):
        gi = np.where(a < cap - EPS, g, np.inf)
        gj = np.where(a > EPS, g, -np.inf)
        i, j = int(np.argmin(gi)), int(np.argmax(gj))
        gap = float(gj[j] - gi[i])
        first = gap if first is None else first
        if not gap > tol:
            break
        step = min((g[j] - g[i]) / max(q[i, i] + q[j, j] - 2.0 * q[i, j], EPS), cap[i] - a[i], a[j])
        a[i] += step
        a[j] -= step
        g += step * (q[:, i] - q[:, j])
    return first


def solve_one_class(x: np.ndarray, w: np.ndarray, nu: float, gamma: float) -> tuple[np.ndarray, float]:
    """Multipliers (summed per distinct vector) and ``rho`` of the weighted one-class dual."""
    q, cap = rbf(x, x, gamma), w.astype(float)
    a = np.clip(nu * cap.sum() - (np.cumsum(cap) - cap), 0.0, cap)
    g = q @ a
    improve(q, a, cap, g)
    free = (a > EPS) & (a < cap - EPS)
    if free.any():
        return a, float(g[free].mean())
    full = a >= cap - EPS
    bounds = [f(g[part]) for f, part in ((np.max, full), (np.min, ~full)) if part.any()]
    return a, float(np.mean(bounds))


def _standardized_vectors(frame: DataFrame, keys: list[str], features: Sequence[str]) -> DataFrame:
    params = standardize_params(frame, keys, features)
    vectors = distinct_vectors(frame, keys, features)
    z = F.transform(F.col("x"), lambda v, i: (v - F.col("mean")[i]) / F.col("scale")[i])
    return vectors.join(params, keys).withColumn("z", z).drop("mean", "scale")


def _typed(frame: DataFrame, keys: list[str], rest: str) -> str:
    return ", ".join([f"{k} {frame.schema[k].dataType.simpleString()}" for k in keys] + [rest])


def kernel_sums(vectors: DataFrame, support: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per vector (keys, vid), ``total``: the sum of ``coef * K(z, own z)`` over the run's ``support``.

    Both sides are cut into blocks, and every pair of blocks is one task.
    ``support`` has the keys, ``z``, ``coef`` and the run's ``gamma``.
    """
    keys = list(keys)
    sizes = [
        side.groupBy(*keys).agg(F.ceil(F.count("*") / most).cast("int").alias(name))
        for side, most, name in ((vectors, VECTORS_PER_TASK, "v_blocks"), (support, SUPPORT_PER_TASK, "s_blocks"))
    ]
    blocks = materialize(sizes[0].join(sizes[1], keys))

    def dealt(side: DataFrame, own: str, other: str, number: Column, columns: list[str]) -> DataFrame:
        placed = side.join(blocks, keys).withColumn(own, F.pmod(number, F.col(own + "_blocks")).cast("int"))
        copied = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "_blocks") - 1)))
        return copied.select(*[F.col(c).alias(f"{own}_{c}") for c in keys], F.col("v").alias(f"{own}_v"), F.col("s").alias(f"{own}_s"), *columns)

    left = dealt(vectors, "v", "s", F.col("vid"), ["vid", "z"])
    right = dealt(support, "s", "v", F.xxhash64("z"), [F.col("z").alias("sv"), "coef", "gamma"])
    groups = [[f"{side}_{c}" for c in [*keys, "v", "s"]] for side in "vs"]

    def add_up(vpdf: pd.DataFrame, spdf: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({k: vpdf[f"v_{k}"] for k in keys} | {"vid": vpdf["vid"], "part": 0.0})
        if len(vpdf) and len(spdf):
            spdf = spdf.sort_values("sv", key=lambda c: c.map(tuple))  # sums do not depend on the order of arrival
            z, sv = (np.stack(c.to_numpy()).astype(float) for c in (vpdf["z"], spdf["sv"]))
            coef, gamma = spdf["coef"].to_numpy(dtype=float), float(spdf["gamma"].iloc[0])
            out["part"] = np.concatenate([rbf(z[i : i + 256], sv, gamma) @ coef for i in range(0, len(z), 256)])
        return out

    pairs = left.repartition(*groups[0]).groupBy(*groups[0]).cogroup(right.repartition(*groups[1]).groupBy(*groups[1]))
    parts = pairs.applyInPandas(add_up, _typed(vectors, keys, "vid long, part double"))
    return parts.groupBy(*keys, "vid").agg(F.sum("part").alias("total"))


def _fit_whole(train: DataFrame, keys: list[str], nu: float) -> DataFrame:
    """Rows (keys, z, coef, rho, gamma), one per support vector, each run solved in one task."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("vid", kind="mergesort")
        a, rho = solve_one_class(np.stack(pdf["z"].to_numpy()).astype(float), pdf["w"].to_numpy(dtype=float), nu, float(pdf["gamma"].iloc[0]))
        return pdf[[*keys, "z", "gamma"]].assign(coef=a, rho=rho)[a > EPS]

    return train.groupBy(*keys).applyInPandas(fit, _typed(train, keys, "z array<double>, coef double, rho double, gamma double"))


def _fit_decomposed(train: DataFrame, keys: list[str], nu: float) -> DataFrame:
    """The same for runs too large for one task.

    Each round takes vectors that can still gain weight and have the smallest
    gradients, and as many that can lose it and have the largest.  A run is done
    when no such pair violates the optimum by more than the tolerance.
    """
    started = running_totals(train, keys, "vid", ["w"])
    rows = train.groupBy(*keys).agg(F.sum("w").alias("rows"))
    a = F.greatest(F.lit(0.0), F.least("w", F.col("rows") * nu - (F.col("cum_w") - F.col("w"))))
    started = materialize(started.join(rows, keys).select(*keys, "vid", "z", "w", "gamma", a.alias("a")))
    columns = [*keys, "vid", "z", "w", "gamma", "a", "g"]

    def gradients(active: DataFrame, changed: DataFrame) -> DataFrame:
        return kernel_sums(active.select(*keys, "vid", "z"), changed.select(*keys, "z", "coef", "gamma"), keys)

    first = gradients(started, started.where(F.col("a") > EPS).withColumnRenamed("a", "coef"))
    active = materialize(started.join(first.withColumnRenamed("total", "g"), [*keys, "vid"]).select(*columns))
    gains, loses = F.col("a") < F.col("w") - EPS, F.col("a") > EPS
    half = WORKING // 2

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("vid")
        z = np.stack(pdf["z"].to_numpy()).astype(float)
        a, cap, g = (pdf[c].to_numpy(dtype=float).copy() for c in ("a", "w", "g"))
        gap = improve(rbf(z, z, float(pdf["gamma"].iloc[0])), a, cap, g, TOLERANCE / 2)
        change = a - pdf["a"].to_numpy(dtype=float)
        return pdf[[*keys, "vid", "z", "gamma"]].assign(coef=change, a=a, gap=gap if np.any(change) else 0.0)

    finished = None
    while True:
        sides = [
            active.where(side).withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(order, "vid"))).where(F.col("place") <= half)
            for side, order in ((gains, F.asc("g")), (loses, F.desc("g")))
        ]
        worst = sides[0].union(sides[1]).drop("place").dropDuplicates([*keys, "vid"])
        solved = worst.groupBy(*keys).applyInPandas(solve, _typed(train, keys, "vid long, z array<double>, gamma double, coef double, a double, gap double"))
        solved = materialize(solved)
        open_runs = solved.where(F.col("gap") > TOLERANCE).select(*keys).distinct()
        done = active.join(open_runs, keys, "left_anti")
        finished = done if finished is None else finished.union(done)
        changed = solved.where((F.col("gap") > TOLERANCE) & (F.col("coef") != 0))
        if changed.isEmpty():
            break
        active = active.join(open_runs, keys, "left_semi")
        moved = gradients(active, changed)
        active = active.join(moved, [*keys, "vid"]).join(changed.select(*keys, "vid", F.col("a").alias("new_a")), [*keys, "vid"], "left")
        active = active.withColumns({"g": F.col("g") + F.col("total"), "a": F.coalesce("new_a", "a")}).select(*columns)
        # A table carries no facts about its columns along; they would pile up over the rounds and slow planning down.
        active = written(train.sparkSession, active, work_path(train.sparkSession, "ocsvm"))

    free, full = gains & loses, ~gains
    middle = (F.coalesce(F.max(F.when(full, F.col("g"))), F.min(F.when(~full, F.col("g")))) + F.coalesce(F.min(F.when(~full, F.col("g"))), F.max(F.when(full, F.col("g"))))) / 2
    rho = finished.groupBy(*keys).agg(F.coalesce(F.avg(F.when(free, F.col("g"))), middle).alias("rho"))
    return finished.where(loses).join(rho, keys).select(*keys, "z", F.col("a").alias("coef"), "rho", "gamma")


def fit_ocsvm(vectors: DataFrame, keys: Sequence[str], nu: float = CONTAMINATION) -> DataFrame:
    """Rows (keys, z, coef, rho, gamma): the support vectors of each run, their multipliers, ``rho`` and ``gamma``."""
    keys = list(keys)
    cells = F.col("w") * F.size("z")
    squares = F.aggregate("z", F.lit(0.0), lambda s, v: s + v * v) * F.col("w")
    sums = F.aggregate("z", F.lit(0.0), lambda s, v: s + v) * F.col("w")
    train = vectors.where(F.col("train_weight") > 0).select(*keys, "vid", "z", F.col("train_weight").cast("double").alias("w"))
    variance = F.sum(squares) / F.sum(cells) - F.pow(F.sum(sums) / F.sum(cells), F.lit(2))
    per_run = train.groupBy(*keys).agg(
        F.when(variance > 1e-12, 1 / (F.max(F.size("z")) * variance)).otherwise(1.0).alias("gamma"), F.count("*").alias("n")
    )
    train = materialize(train.join(per_run, keys))
    fitted = _fit_whole(train.where(F.col("n") <= WHOLE), keys, nu)
    large = train.where(F.col("n") > WHOLE).drop("n")
    return fitted if large.isEmpty() else fitted.unionByName(_fit_decomposed(large, keys, nu))


def ocsvm_scores(
    frame: DataFrame,
    keys: Sequence[str] = ("run_id",),
    nu: float = CONTAMINATION,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Per distinct vector of each run: ``raw`` = ``score`` = rho - decision sum, ``y_pred`` = score >= 0."""
    keys = list(keys)
    vectors = materialize(_standardized_vectors(frame, keys, features))
    support = materialize(fit_ocsvm(vectors, keys, nu))
    sums = kernel_sums(vectors.select(*keys, "vid", "z"), support, keys)
    raw = F.col("rho") - F.col("total")
    return sums.join(support.groupBy(*keys).agg(F.first("rho").alias("rho")), keys).select(
        *keys,
        "vid",
        raw.alias("raw"),
        F.lit(0.0).alias("offset"),
        raw.alias("score"),
        (raw >= 0).cast("int").alias("y_pred"),
    )
