"""Offline evaluation compositions over DataFrames (no I/O).

``keys`` names the columns that identify one run: ``("run_id",)`` for the
project tables, ``("scenario", "run")`` for logs grouped that way.  All runs
are evaluated in one Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.constants import (
    CONTAMINATION,
    FEATURE_COLUMNS,
    MAIN_MODELS,
    MIN_EVAL_ROWS,
    MODE_RULE,
    RULE_MODEL,
    WINDOW_SIZE,
)
from loglens.operators import evaluation as ev
from loglens.operators.features import rule_score_column
from loglens.session import materialize


def eligible_rows(frame: DataFrame, keys: Sequence[str], min_rows: int = MIN_EVAL_ROWS) -> DataFrame:
    """Rows of runs with at least ``min_rows`` rows."""
    keys = list(keys)
    big = frame.groupBy(*keys).count().where(F.col("count") >= min_rows).select(*keys)
    return frame.join(big, keys, "left_semi")


def rule_scored_rows(
    labelled: DataFrame, keys: Sequence[str] = ("run_id",), limits: dict | None = None
) -> DataFrame:
    """Labelled rows of eligible runs with the rule's score and prediction (model ``rule_based_baseline``)."""
    score = rule_score_column(limits)
    rows = eligible_rows(labelled, keys)
    return rows.select(
        *labelled.columns,
        F.lit(RULE_MODEL).alias("model"),
        score.alias("score"),
        (score >= 1.0).cast("int").alias("y_pred"),
    )


def rule_run_info(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label source, mode and training rows of the rule model per run."""
    return scored.groupBy(*keys, "model").agg(
        F.first("label_source").alias("label_source"),
        F.lit(MODE_RULE).alias("evaluation_mode"),
        F.lit(0).cast("long").alias("train_samples"),
    )


def rule_evaluation(labelled: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """The rule baseline's 22-column comparison row per run."""
    scored = materialize(rule_scored_rows(labelled, keys))
    return ev.comparison_rows(scored, rule_run_info(scored, keys), keys)


def run_summary(
    training: DataFrame,
    keys: Sequence[str] = ("run_id",),
    window_size: float = WINDOW_SIZE,
    contamination: float = CONTAMINATION,
    models: Sequence[str] = MAIN_MODELS,
) -> DataFrame:
    """One row per evaluated run: label source, mode, training and total rows, parameters."""
    agg = training.groupBy(*keys).agg(
        F.first("label_source").alias("label_source"),
        F.first("evaluation_mode").alias("evaluation_mode"),
        F.first("train_samples").alias("train_samples"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return agg.select(
        *keys,
        "label_source",
        "evaluation_mode",
        F.col("train_samples").cast("long"),
        F.col("total_rows").cast("long"),
        F.lit(int(window_size)).cast("long").alias("window_size"),
        F.lit(float(contamination)).alias("contamination"),
        F.array(*[F.lit(m) for m in models]).alias("models"),
        F.array(*[F.lit(f) for f in FEATURE_COLUMNS]).alias("features"),
    )
