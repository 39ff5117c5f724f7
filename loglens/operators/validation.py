"""How detectors do on runs they were not tuned on, and on each style of attack."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.constants import WINDOW_SIZE
from loglens.functions.scalars import is_finite
from loglens.operators.evaluation import metrics_from_counts

# Decimals to which a score and a threshold are compared.
SCORE_DECIMALS = 9


def thresholds_of_others(best: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per (keys..., model): the mean ``best_threshold`` of all other runs, and how many have one.

    ``best`` has a row per run and model.  The sum over all runs, less the
    run's own value, is taken in decimals: it is exact, so nothing of the own
    value stays behind.  Without another run the threshold is null.
    """
    exact = F.col("best_threshold").cast("decimal(38,15)")
    totals = best.groupBy("model").agg(F.sum(exact).alias("_sum"), F.count("best_threshold").alias("_runs"))
    others = F.col("_runs") - F.col("best_threshold").isNotNull().cast("long")
    rest = (F.col("_sum") - F.coalesce(exact, F.lit(0))).cast("double")
    return best.join(totals, "model").select(*keys, "model", others.alias("other_runs"), F.try_divide(rest, others).alias("threshold"))


def metrics_at(sweep: DataFrame, thresholds: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """``thresholds`` with the confusion counts and metrics of predicting an anomaly at ``score >= threshold``.

    ``sweep`` is the output of ``threshold_sweep``: a row per distinct score
    with the attacked and normal rows that have it, so no scored row is read
    again.  A null threshold gives null counts and metrics.
    """
    group = [*keys, "model"]
    reached = F.round("_score", SCORE_DECIMALS) >= F.round("threshold", SCORE_DECIMALS)

    def rows(column: str, predicted: bool):
        # A null threshold makes the comparison null, and a sum of nulls is null.
        return F.sum(F.when(reached.isNotNull(), F.when(reached == predicted, F.col(column)).otherwise(0)))

    scores = sweep.select(*group, F.col("threshold").alias("_score"), "own_tp", "own_fp")
    counts = scores.join(thresholds.select(*group, "threshold"), group).groupBy(*group).agg(
        rows("own_fp", False).alias("true_negatives"),
        rows("own_fp", True).alias("false_positives"),
        rows("own_tp", False).alias("false_negatives"),
        rows("own_tp", True).alias("true_positives"),
    )
    known = F.col("true_negatives").isNotNull()
    metrics = metrics_from_counts(counts).withColumns({m: F.when(known, F.col(m)) for m in ("precision", "recall", "f1", "accuracy")})
    return thresholds.join(metrics, group)


def attacked_windows(labels: DataFrame, window_size: float = WINDOW_SIZE, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Distinct (keys..., ip, window, attack_style) of the label log's attack rows that name a client and a time."""
    time = F.col("time").cast("double")
    window = F.floor(time / F.lit(float(window_size))).cast("long")
    attacks = labels.where((F.col("label") == "attack") & is_finite(time) & (F.col("client_ip") != ""))
    return attacks.select(*keys, F.col("client_ip").alias("ip"), window.alias("window"), "attack_style").distinct()


def detection_by_style(attacked: DataFrame, scored: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per attack style and detector: runs, attacked windows, those detected, and their share.

    A window attacked in two styles counts under both; a missing style is one
    of its own.  Attacked windows without a scored row do not count.
    """
    found = attacked.join(scored.select(*keys, "ip", "window", "model", "y_pred"), [*keys, "ip", "window"])
    # Counting per run first leaves one row per run, so runs need no distinct count.
    per_run = found.groupBy("attack_style", "model", *keys).agg(F.count(F.lit(1)).alias("_attacked"), F.sum("y_pred").alias("_detected"))
    totals = per_run.groupBy("attack_style", "model").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("_attacked").alias("attacked"), F.sum("_detected").alias("detected")
    )
    return totals.withColumn("recall", F.col("detected") / F.col("attacked"))
