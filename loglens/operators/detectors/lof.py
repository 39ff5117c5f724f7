"""Local outlier factor (Breunig et al., SIGMOD 2000) in novelty mode, per run.

Neighbours are exact.  Distances are rounded to ``DECIMALS`` places, and of
equally near vectors the smaller one (compared feature by feature) is taken
first, so the result depends on neither the machine nor the cut into blocks.

Each run's distinct vectors are sorted by their distance to a pivot and cut into
blocks of ``block`` vectors.  A first pass compares every block with itself,
which bounds how far away its vectors' neighbours can be.  By the triangle
inequality two vectors are at least as far apart as their distances to any pivot
differ, so a second pass only compares pairs of blocks within that bound.

Multiplicities are weights: neighbours are taken in order until their weights
reach ``k``, the last one in part.  When fitting, a vector's own weight is one
lower (a row is not its own neighbour); when scoring, a training row finds
itself at distance 0.

``kdist``, ``lrd`` and the training scores come from the fit pass; every
vector's ``lrd`` and LOF from the scoring pass, all by joins.  The detector
score is LOF minus the ``1 - contamination`` quantile of training LOFs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.constants import CONTAMINATION, FEATURE_COLUMNS
from loglens.operators.detectors.vectors import distinct_vectors
from loglens.operators.ordered import running_totals, weighted_quantile
from loglens.session import materialize

BLOCK = 2048
DECIMALS = 9
PIVOTS = 3
# Keeps block pairs whose bound is only exceeded by rounding.
SLACK = 1e-6


def neighbour_count(train_rows: int, floor: int = 2, cap: int = 20) -> int:
    """``k = max(floor, min(cap, n - 1))``."""
    return max(floor, min(cap, train_rows - 1))


def _apart(x: str, y: str) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(x, y, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v))


def numbered_vectors(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``vectors`` with ``at``, a number that rises with the vector ``x`` within each run."""
    ranged = vectors.repartitionByRange(*keys, "x").sortWithinPartitions(*keys, "x")
    return materialize(ranged.withColumn("at", F.monotonically_increasing_id()))


def _blocked(vectors: DataFrame, keys: list[str], block: int) -> DataFrame:
    """``vectors`` with their distances ``p0 ..`` to the run's pivots and their ``block``.

    The first pivot is the run's smallest vector; each other one is the vector
    farthest from the pivot before it.
    """
    pivot = vectors.groupBy(*keys).agg(F.min("x").alias("pivot"))
    for i in range(PIVOTS):
        # Computed here: each pivot follows from the one before, so the work left open would double with every pivot.
        vectors = vectors.join(materialize(pivot), keys).withColumn(f"p{i}", _apart("x", "pivot")).drop("pivot")
        pivot = vectors.groupBy(*keys).agg(F.max_by("x", F.struct(f"p{i}", "at")).alias("pivot"))
    # The last pivot lies at one end of the run, so distances to it tell most vectors apart.
    placed = running_totals(vectors, keys, f"p{PIVOTS - 1}", [])
    return materialize(placed.withColumn("block", F.floor((F.col("position") - 1) / block)).drop("position"))


def _nearest(keys: list[str]):
    """Compares the queries of one block with the training vectors of another (see ``weighted_knn``)."""
    columns = [*keys, "mode", "qid", "tid", "dist", "used", "k"]

    def local(qpdf: pd.DataFrame, tpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty:
            return pd.DataFrame(columns=columns)
        k = float(qpdf["k"].iloc[0])
        qid, fit = qpdf["at"].to_numpy(dtype=np.int64), qpdf["w"].to_numpy(dtype=float) > 0
        tid, tw = tpdf["t_at"].to_numpy(dtype=np.int64), tpdf["t_w"].to_numpy(dtype=float)
        dist = np.zeros((len(qid), len(tid)))
        if len(tid):
            for q, t in zip(np.stack(qpdf["x"].to_numpy()).T, np.stack(tpdf["t_x"].to_numpy()).T, strict=True):
                dist += (q[:, None] - t[None, :]) ** 2
            dist = np.round(np.sqrt(dist), DECIMALS)
        # Every vector weighs 1 at least, apart from the query itself when fitting.
        most, reach, found = int(k) + 1, 0.0, []
        for i, row in enumerate(dist):
            some = np.flatnonzero(row <= np.partition(row, most - 1)[most - 1]) if len(row) > most else np.arange(len(row))
            order = some[np.lexsort((tid[some], row[some]))]
            for mode in (0, 1) if fit[i] else (0,):
                weights = tw[order] - (mode * (tid[order] == qid[i]))
                before = np.cumsum(weights) - weights
                take = (weights > 0) & (before < k)
                near, used = order[take], np.minimum(weights[take], k - before[take])
                found.append((mode, qid[i], tid[near], row[near], used))
                reach = max(reach, row[near[-1]] if len(near) and used.sum() >= k else np.inf)
        # How far the block's neighbours can be away, in a row of its own.
        found.append((-1, int(qpdf["block"].iloc[0]), np.array([-1]), np.array([reach]), np.array([0.0])))
        sizes = [len(f[2]) for f in found]
        out = {"mode": np.repeat([f[0] for f in found], sizes), "qid": np.repeat([f[1] for f in found], sizes)}
        out |= {c: np.concatenate([f[i] for f in found]) for i, c in enumerate(("tid", "dist", "used"), 2)}
        return pd.DataFrame({c: qpdf[c].iloc[0] for c in keys} | out | {"k": k}, index=range(sum(sizes)))[columns]

    return local


def _far_apart(keys: list[str], blocks: DataFrame, own: DataFrame) -> DataFrame:
    """Pairs (keys, block, with) of different blocks that may hold neighbours of each other's vectors."""
    low, high = [f"lo{i}" for i in range(PIVOTS)], [f"hi{i}" for i in range(PIVOTS)]
    # Over a pivot, no training vector of a block with k + 1 rows is farther than both distances together.
    enough = blocks.where(F.col("rows") > F.col("k")).groupBy(*keys).agg(*[F.min(h).alias("near_" + h) for h in high])
    bounded = blocks.join(own, [*keys, "block"]).join(enough, keys, "left")
    reach = F.least("reach", *[F.coalesce(F.col(h) + F.col("near_" + h), F.lit(float("inf"))) for h in high])
    left = bounded.select(*keys, "block", reach.alias("reach"), *low, *high)
    right = blocks.where("rows > 0").select(*keys, F.col("block").alias("with"), *[F.col(c).alias("t_" + c) for c in [*low, *high]])
    gap = F.greatest(*[F.greatest(F.col("t_" + lo) - F.col(hi), F.col(lo) - F.col("t_" + hi)) for lo, hi in zip(low, high, strict=True)])
    return left.join(right, keys).where((F.col("block") != F.col("with")) & (gap <= F.col("reach") + SLACK)).select(*keys, "block", "with")


def weighted_knn(vectors: DataFrame, keys: Sequence[str], block: int = BLOCK) -> DataFrame:
    """Exact weighted k nearest training vectors of every vector.

    ``vectors``: keys, ``at`` (see ``numbered_vectors``), ``x``, ``w`` (training
    rows of the vector, 0 for none) and the run's ``k``.  Returns keys, ``mode``,
    ``qid``, ``tid``, ``dist`` and ``used`` (weight taken from that neighbour;
    they sum to k).  Mode 0 lists every vector's neighbours with full weights (a
    training row finds itself); mode 1, for training vectors only, lists them
    with the vector's own weight one lower (a row is not its own neighbour).
    """
    keys = list(keys)
    placed = _blocked(vectors, keys, block)
    kinds = ", ".join(f"{k} {vectors.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{kinds}, mode int, qid long, tid long, dist double, used double, k double"
    left, right = [*keys, "block", "with"], [*[f"t_{k}" for k in keys], "t_block", "t_with"]

    def compared(pairs: DataFrame) -> DataFrame:
        q = placed.join(pairs, [*keys, "block"]).select(*left, "at", "x", "w", "k")
        t = placed.where("w > 0").withColumnRenamed("block", "with").join(pairs, [*keys, "with"])
        t = t.select(*[F.col(a).alias(b) for a, b in zip([*left, "at", "x", "w"], [*right, "t_at", "t_x", "t_w"], strict=True)])
        # Each block pair is its own task, whatever partitioning the joins left.
        return q.repartition(*left).groupBy(*left).cogroup(t.repartition(*right).groupBy(*right)).applyInPandas(_nearest(keys), schema)

    boxes = [f(f"p{i}").alias(f"{name}{i}") for i in range(PIVOTS) for f, name in ((F.min, "lo"), (F.max, "hi"))]
    blocks = materialize(placed.groupBy(*keys, "block").agg(F.sum("w").alias("rows"), F.first("k").alias("k"), *boxes))
    within = materialize(compared(blocks.select(*keys, "block", F.col("block").alias("with"))))
    own = within.where("mode = -1").select(*keys, F.col("qid").alias("block"), F.col("dist").alias("reach"))
    pairs = materialize(_far_apart(keys, blocks, own))
    found = within.where("mode >= 0")
    if not pairs.isEmpty():
        found = found.union(compared(pairs).where("mode >= 0"))
    # Each task carries its run's k, so the merge needs no join with a per-run table.
    w = Window.partitionBy(*keys, "mode", "qid").orderBy("dist", "tid").rowsBetween(Window.unboundedPreceding, 0)
    merged = found.repartition(*keys, "mode", "qid").withColumn("_before", F.sum("used").over(w) - F.col("used")).where("_before < k")
    return merged.select(*keys, "mode", "qid", "tid", "dist", F.least(F.col("used"), F.col("k") - F.col("_before")).alias("used"))


def lof_scores(
    frame: DataFrame,
    keys: Sequence[str] = ("run_id",),
    contamination: float = CONTAMINATION,
    k_floor: int = 2,
    k_cap: int = 20,
    features: Sequence[str] = FEATURE_COLUMNS,
    block: int = BLOCK,
) -> DataFrame:
    """Per distinct vector of each run: ``raw`` LOF, ``offset``, ``score = raw - offset``, ``y_pred``."""
    keys = list(keys)
    vectors = numbered_vectors(distinct_vectors(frame, keys, features), keys)
    n_train = vectors.groupBy(*keys).agg(F.sum("train_weight").alias("_n"))
    wanted = F.greatest(F.lit(k_floor), F.least(F.lit(k_cap), F.col("_n") - 1))
    k = F.greatest(F.lit(1), F.least(wanted, F.col("_n") - 1)).cast("double")
    # One neighbour pass: every vector against the training set; training
    # vectors also get their list without themselves (the fit).
    queries = vectors.join(n_train, keys).select(*keys, "at", "x", F.col("train_weight").cast("double").alias("w"), k.alias("k"))
    nn = materialize(weighted_knn(queries, keys, block))
    fit_nn = nn.where(F.col("mode") == 1).drop("mode")
    score_nn = nn.where(F.col("mode") == 0).drop("mode")
    kdist = fit_nn.groupBy(*keys, "qid").agg(F.max("dist").alias("kdist")).withColumnRenamed("qid", "tid")
    kk = n_train.select(*keys, k.alias("k"))

    def lrd_of(nn: DataFrame) -> DataFrame:
        reach = nn.join(kdist, [*keys, "tid"]).select(
            *keys, "qid", "tid", "used", F.greatest(F.col("kdist"), F.col("dist")).alias("reach")
        )
        return (
            reach.groupBy(*keys, "qid")
            .agg(F.sum(F.col("used") * F.col("reach")).alias("_s"))
            .join(kk, keys)
            .select(*keys, "qid", (F.lit(1.0) / (F.col("_s") / F.col("k") + F.lit(1e-10))).alias("lrd"))
        )

    train_lrd = lrd_of(fit_nn).withColumnRenamed("qid", "tid").withColumnRenamed("lrd", "t_lrd")

    def lof_of(nn: DataFrame, own_lrd: DataFrame) -> DataFrame:
        mean_nbr = (
            nn.join(train_lrd, [*keys, "tid"])
            .groupBy(*keys, "qid")
            .agg(F.sum(F.col("used") * F.col("t_lrd")).alias("_s"))
            .join(kk, keys)
            .select(*keys, "qid", (F.col("_s") / F.col("k")).alias("_m"))
        )
        return mean_nbr.join(own_lrd, [*keys, "qid"]).select(
            *keys, F.col("qid").alias("at"), (F.col("_m") / F.col("lrd")).alias("raw")
        )

    train_lof = lof_of(fit_nn, lrd_of(fit_nn))
    offsets = weighted_quantile(
        train_lof.join(vectors.select(*keys, "at", "train_weight"), [*keys, "at"]),
        keys,
        "raw",
        "train_weight",
        1.0 - contamination,
        "offset",
    )
    raw = lof_of(score_nn, lrd_of(score_nn))
    return raw.join(vectors.select(*keys, "at", "vid"), [*keys, "at"]).join(offsets, keys).select(
        *keys,
        "vid",
        "raw",
        "offset",
        (F.col("raw") - F.col("offset")).alias("score"),
        (F.col("raw") - F.col("offset") > 0).cast("int").alias("y_pred"),
    )
