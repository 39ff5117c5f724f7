"""Ground-truth labels, the warm-up baseline and the training-row choice.

The label log answers two questions per run: which windows and which
(client, window) pairs carried attack or normal traffic.  Both are distinct
projections of the log and are joined to the feature rows by key; nothing is
collected.  Each fallback (pairs, windows, failed-login proxy; warm-up,
normal rows, every row) is decided once per run from a per-run summary that
is joined back.  Those summaries have one row per run, so adaptive execution
broadcasts them when they are small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.constants import (
    LABEL_IP_WINDOW,
    LABEL_PROXY,
    LABEL_WINDOW,
    LABEL_WINDOW_FALLBACK,
    MIN_EVAL_ROWS,
    MODE_IN_SAMPLE,
    MODE_WARMUP,
    WINDOW_SIZE,
)
from loglens.functions.scalars import is_finite


def label_targets(
    labels: DataFrame, window_size: float = WINDOW_SIZE, keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Distinct ``(keys..., label, window, client_ip)`` of the label log.

    Only rows labelled exactly ``normal`` or ``attack`` with a time count (the
    metadata row has no label).  An empty client ip reads as null.
    """
    time = F.col("time").cast("double")
    return (
        labels.where(F.col("label").isin("normal", "attack") & is_finite(time))
        .select(
            *keys,
            F.col("label"),
            F.floor(time / F.lit(float(window_size))).cast("long").alias("window"),
            F.when(F.col("client_ip") != "", F.col("client_ip")).alias("client_ip"),
        )
        .distinct()
    )


def _attack_pairs(targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        targets.where((F.col("label") == "attack") & F.col("client_ip").isNotNull())
        .select(*keys, F.col("client_ip").alias("ip"), "window")
        .distinct()
    )


def _windows(targets: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    return targets.where(F.col("label") == label).select(*keys, "window").distinct()


def labelled_features(
    features: DataFrame, targets: DataFrame, keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Every feature row with ``y_true`` and the run's ``label_source``.

    Per run: pair labels when some attack pair matches a feature row; else
    window labels (named a fallback when unmatched pairs exist); else
    ``failed_logins > 0`` as a proxy.
    """
    keys = list(keys)
    pairs = _attack_pairs(targets, keys).withColumn("_pair", F.lit(1))
    attack_windows = _windows(targets, keys, "attack").withColumn("_attack_window", F.lit(1))
    flagged = (
        features.join(pairs, [*keys, "ip", "window"], "left")
        .join(attack_windows, [*keys, "window"], "left")
        .withColumn("_pair", F.coalesce("_pair", F.lit(0)))
        .withColumn("_attack_window", F.coalesce("_attack_window", F.lit(0)))
    )
    matched = flagged.groupBy(*keys).agg(F.max("_pair").alias("_any_match"))
    has_pairs = pairs.select(*keys).distinct().withColumn("_has_pairs", F.lit(True))
    has_windows = (
        attack_windows.select(*keys).distinct().withColumn("_has_windows", F.lit(True))
    )
    run_flags = (
        matched.join(has_pairs, keys, "left")
        .join(has_windows, keys, "left")
        .select(
            *keys,
            F.when(F.col("_any_match") == 1, F.lit(LABEL_IP_WINDOW))
            .when(F.col("_has_pairs"), F.lit(LABEL_WINDOW_FALLBACK))
            .when(F.col("_has_windows"), F.lit(LABEL_WINDOW))
            .otherwise(F.lit(LABEL_PROXY))
            .alias("label_source"),
        )
    )
    y_true = (
        F.when(F.col("label_source") == LABEL_IP_WINDOW, F.col("_pair"))
        .when(F.col("label_source") == LABEL_PROXY, (F.col("failed_logins") > 0).cast("int"))
        .otherwise(F.col("_attack_window"))
    )
    out = flagged.join(run_flags, keys).withColumn("y_true", y_true.cast("int"))
    return out.select(*features.columns, "y_true", "label_source")


def warmup_baseline(
    features: DataFrame, targets: DataFrame, keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Feature rows in a normal window that precedes the run's first attack window.

    ``window < min(attack window)`` already excludes every attack window, so
    the anti-join of the definition is implied.
    """
    keys = list(keys)
    first_attack = (
        _windows(targets, keys, "attack").groupBy(*keys).agg(F.min("window").alias("_first"))
    )
    normal = _windows(targets, keys, "normal")
    return (
        features.join(normal, [*keys, "window"], "left_semi")
        .join(first_attack, keys)
        .where(F.col("window") < F.col("_first"))
        .select(*features.columns)
    )


def training_frame(
    labelled: DataFrame,
    targets: DataFrame,
    keys: Sequence[str] = ("run_id",),
    min_rows: int = MIN_EVAL_ROWS,
) -> DataFrame:
    """Mark each eligible run's training rows and name the evaluation mode.

    Runs with fewer than ``min_rows`` feature rows are dropped.  Per run: the
    warm-up rows if there are at least ``min_rows`` of them; else the rows
    with ``y_true = 0`` if enough; both ``warmup_normal_baseline`` and only
    when the run has attack windows.  Otherwise every row,
    ``in_sample_unsupervised``.  Returns the labelled rows with ``is_train``,
    ``evaluation_mode`` and ``train_samples``.
    """
    keys = list(keys)
    first_attack = (
        _windows(targets, keys, "attack").groupBy(*keys).agg(F.min("window").alias("_first"))
    )
    normal = _windows(targets, keys, "normal").withColumn("_normal", F.lit(True))
    rows = (
        labelled.join(normal, [*keys, "window"], "left")
        .join(first_attack, keys, "left")
        .withColumn(
            "_warm",
            F.coalesce(F.col("_normal"), F.lit(False))
            & F.coalesce(F.col("window") < F.col("_first"), F.lit(False)),
        )
    )
    per_run = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("_warm").cast("long")).alias("_warm_rows"),
        F.sum((F.col("y_true") == 0).cast("long")).alias("_normal_rows"),
        F.max(F.col("_first").isNotNull()).alias("_has_attack"),
    )
    choice = per_run.where(F.col("_rows") >= min_rows).select(
        *keys,
        F.when(F.col("_has_attack") & (F.col("_warm_rows") >= min_rows), F.lit("warm"))
        .when(F.col("_has_attack") & (F.col("_normal_rows") >= min_rows), F.lit("normal"))
        .otherwise(F.lit("all"))
        .alias("_choice"),
        F.when(F.col("_has_attack") & (F.col("_warm_rows") >= min_rows), F.col("_warm_rows"))
        .when(F.col("_has_attack") & (F.col("_normal_rows") >= min_rows), F.col("_normal_rows"))
        .otherwise(F.col("_rows"))
        .alias("train_samples"),
    )
    is_train = (
        F.when(F.col("_choice") == "warm", F.col("_warm"))
        .when(F.col("_choice") == "normal", F.col("y_true") == 0)
        .otherwise(F.lit(True))
    )
    mode = F.when(F.col("_choice") == "all", F.lit(MODE_IN_SAMPLE)).otherwise(F.lit(MODE_WARMUP))
    out = rows.join(choice, keys).select(
        *labelled.columns,
        is_train.alias("is_train"),
        mode.alias("evaluation_mode"),
        F.col("train_samples").cast("long"),
    )
    return out
