"""Feature drift of current traffic against the training baseline.

One pass per run computes, for all 13 features at once, the baseline mean,
population deviation and range (``is_train`` rows) and the current mean (all
rows).  The wide per-run result is small and is unpivoted to one row per
(run, feature) afterwards, so the row data are never multiplied by 13.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.constants import DRIFT_THRESHOLD, FEATURE_COLUMNS


def _stack(prefixes: Sequence[str], features: Sequence[str]) -> F.Column:
    """``inline(array(struct(name, p1_f, p2_f, ...), ...))`` over the features."""
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(f).alias("feature"), *[F.col(f"{p}{f}").alias(p.rstrip("_")) for p in prefixes])
                for f in features
            ]
        )
    )


def feature_drift(
    frame: DataFrame,
    keys: Sequence[str] = ("run_id",),
    features: Sequence[str] = FEATURE_COLUMNS,
    baseline_flag: str = "is_train",
    current_flag: str | None = None,
) -> DataFrame:
    """``|mean(current) - mean(baseline)| / std_pop(baseline)`` per run and feature.

    A constant baseline feature (min = max) scores the plain absolute
    difference of means.  Current = every row of the run, or the rows
    flagged by ``current_flag`` when given.
    """
    base = F.col(baseline_flag)
    cur = F.lit(True) if current_flag is None else F.col(current_flag)
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        bx = F.when(base, x)
        aggs += [
            F.avg(bx).alias(f"bm_{f}"),
            F.stddev_pop(bx).alias(f"bs_{f}"),
            (F.min(bx) == F.max(bx)).alias(f"bc_{f}"),
            F.avg(F.when(cur, x)).alias(f"cm_{f}"),
        ]
    wide = frame.groupBy(*keys).agg(*aggs)
    long = wide.select(*keys, _stack(["bm_", "bs_", "bc_", "cm_"], features))
    diff = F.abs(F.col("cm") - F.col("bm"))
    score = F.when(F.col("bc") | (F.col("bs") == 0), diff).otherwise(diff / F.col("bs"))
    return long.select(
        *keys,
        "feature",
        F.col("bm").alias("baseline_mean"),
        F.col("cm").alias("current_mean"),
        F.when(F.col("bc"), F.lit(0.0)).otherwise(F.col("bs")).alias("baseline_std"),
        score.alias("score"),
    )


def global_drift(drift: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Unweighted mean of a run's feature scores (0 when it has none)."""
    return drift.groupBy(*keys).agg(
        F.coalesce(F.avg("score"), F.lit(0.0)).alias("global_score")
    )


def detect_drift(
    drift: DataFrame, keys: Sequence[str] = ("run_id",), threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Per run: drift flag (global score >= threshold), global score and a feature -> score map."""
    agg = drift.groupBy(*keys).agg(
        F.coalesce(F.avg("score"), F.lit(0.0)).alias("global_score"),
        F.map_from_entries(F.collect_list(F.struct("feature", "score"))).alias("scores"),
    )
    return agg.select(
        *keys,
        (F.col("global_score") >= F.lit(threshold)).alias("is_drift"),
        "global_score",
        "scores",
    )


def standardize_params(
    frame: DataFrame,
    keys: Sequence[str] = ("run_id",),
    features: Sequence[str] = FEATURE_COLUMNS,
    train_flag: str = "is_train",
) -> DataFrame:
    """Per run: ``mean`` and ``scale`` arrays (population std, 1 for a constant feature)."""
    base = F.col(train_flag)
    aggs = []
    for f in features:
        bx = F.when(base, F.col(f).cast("double"))
        aggs += [
            F.avg(bx).alias(f"m_{f}"),
            F.when(
                (F.min(bx) == F.max(bx)) | (F.stddev_pop(bx) == 0), F.lit(1.0)
            ).otherwise(F.stddev_pop(bx)).alias(f"s_{f}"),
        ]
    wide = frame.groupBy(*keys).agg(*aggs)
    return wide.select(
        *keys,
        F.array(*[F.col(f"m_{f}") for f in features]).alias("mean"),
        F.array(*[F.col(f"s_{f}") for f in features]).alias("scale"),
    )


def standardize(
    frame: DataFrame,
    keys: Sequence[str] = ("run_id",),
    features: Sequence[str] = FEATURE_COLUMNS,
    train_flag: str = "is_train",
) -> DataFrame:
    """Z-scores of every row's features against its run's training rows, as array ``z``."""
    params = standardize_params(frame, keys, features, train_flag)
    joined = frame.join(params, list(keys))
    z = F.array(
        *[
            (F.col(f).cast("double") - F.col("mean")[i]) / F.col("scale")[i]
            for i, f in enumerate(features)
        ]
    )
    return joined.select(*keys, "ip", "window", z.alias("z"))
