"""Detector jobs: fit on each run's training rows, score every row, evaluate.

``training`` below is the output of ``labels.training_frame``: every
feature row of the evaluated runs with ``y_true``, ``is_train``,
``label_source``, ``evaluation_mode`` and ``train_samples``.  Detectors
score distinct vectors; scores reach the rows through an equi-join on
``(keys..., vector id)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.constants import (
    CONTAMINATION,
    FEATURE_COLUMNS,
    MAIN_MODELS,
    MIN_ONLINE_ROWS,
    MODE_IN_SAMPLE,
    RULE_MODEL,
    WINDOW_SIZE,
)
from loglens.operators import evaluation as ev
from loglens.operators import features as feat
from loglens.operators import importance as imp
from loglens.operators.detectors.forest import isolation_forest_scores
from loglens.operators.detectors.lof import lof_scores
from loglens.operators.detectors.svm import ocsvm_scores
from loglens.operators.detectors.vectors import with_row_vector_id
from loglens.plans import offline, traffic
from loglens.session import materialize, work_path
from loglens.sources import access_lines as lines
from loglens.sources.tables import read_table, write_table, written

ENSEMBLE = "ensemble_majority_vote"
TUNED_FOREST = "isolation_forest_tuned"


def _detectors(contamination: float, seed: int) -> dict[str, Callable[[DataFrame, Sequence[str]], DataFrame]]:
    return {
        "isolation_forest": lambda f, k: isolation_forest_scores(f, k, 100, False, contamination, seed),
        "lof": lambda f, k: lof_scores(f, k, contamination),
        "ocsvm": lambda f, k: ocsvm_scores(f, k, contamination),
        TUNED_FOREST: lambda f, k: isolation_forest_scores(f, k, 300, True, contamination, seed),
    }


def vector_scores(
    training: DataFrame,
    model: str,
    keys: Sequence[str] = ("run_id",),
    contamination: float = CONTAMINATION,
    seed: int = 42,
) -> DataFrame:
    """Scores of one detector per distinct vector: keys, vid, raw, offset, score, y_pred."""
    return _detectors(contamination, seed)[model](training, keys)


def rows_with_scores(training: DataFrame, vec_scores: DataFrame, model: str, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    rows = with_row_vector_id(training, keys)
    return rows.join(vec_scores, [*keys, "vid"]).select(
        *keys,
        "ip",
        "window",
        F.lit(model).alias("model"),
        "y_true",
        "raw",
        "offset",
        "score",
        "y_pred",
    )


def score_table(
    training: DataFrame,
    keys: Sequence[str] = ("run_id",),
    models: Sequence[str] = MAIN_MODELS,
    contamination: float = CONTAMINATION,
    seed: int = 42,
) -> DataFrame:
    """The long score table: one row per (run, client, window, model)."""
    parts = [
        rows_with_scores(training, vector_scores(training, m, keys, contamination, seed), m, keys)
        for m in models
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ensemble_majority_vote(scores: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """At least two of forest, LOF and SVM flag the row; score = mean of their scores.

    Rows lacking any of the three scores get no ensemble row.
    """
    main = scores.where(F.col("model").isin(*MAIN_MODELS))
    agg = main.groupBy(*keys, "ip", "window").agg(
        F.first("y_true").alias("y_true"),
        F.sum("y_pred").alias("_votes"),
        F.avg("score").alias("score"),
        F.count_distinct("model").alias("_n"),
    )
    return agg.where(F.col("_n") == len(MAIN_MODELS)).select(
        *keys,
        "ip",
        "window",
        F.lit(ENSEMBLE).alias("model"),
        "y_true",
        F.col("score").alias("raw"),
        F.lit(0.0).alias("offset"),
        "score",
        (F.col("_votes") >= 2).cast("int").alias("y_pred"),
    )


def run_info(training: DataFrame, keys: Sequence[str], models: Sequence[str]) -> DataFrame:
    """Label source, mode and training rows per (run, model)."""
    per_run = training.groupBy(*keys).agg(
        F.first("label_source").alias("label_source"),
        F.first("evaluation_mode").alias("evaluation_mode"),
        F.first("train_samples").alias("train_samples"),
    )
    names = F.explode(F.array(*[F.lit(m) for m in models])).alias("model")
    return per_run.select(*keys, names, "label_source", "evaluation_mode", F.col("train_samples").cast("long"))


def model_comparison(
    training: DataFrame,
    keys: Sequence[str] = ("run_id",),
    extended: bool = True,
    contamination: float = CONTAMINATION,
    seed: int = 42,
    scores: DataFrame | None = None,
) -> DataFrame:
    """The 22-column comparison of every detector per run (rule, forest, LOF, SVM and, when extended, tuned forest and ensemble)."""
    keys = list(keys)
    models = list(MAIN_MODELS) + ([TUNED_FOREST] if extended else [])
    if scores is None:
        scores = materialize(score_table(training, keys, models, contamination, seed))
    learned = scores
    if extended:
        learned = learned.unionByName(ensemble_majority_vote(scores, keys))
    learned_rows = ev.comparison_rows(
        learned, run_info(training, keys, models + ([ENSEMBLE] if extended else [])), keys
    )
    rule = offline.rule_evaluation(training.drop("is_train", "evaluation_mode", "train_samples"), keys)
    return learned_rows.unionByName(rule)


# --- jobs ---------------------------------------------------------------------


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training frame, computed once: every detector reads it several times."""
    return materialize(traffic.training_of(spark, data_dir))


def _single(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    training = _training(spark, data_dir)
    return rows_with_scores(training, vector_scores(training, model, ("run_id",)), model, ("run_id",))


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest scores and predictions per (run, client, window)."""
    return _single(spark, data_dir, "isolation_forest")


def isolation_forest_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 300-tree bootstrap isolation forest scored on every row."""
    return _single(spark, data_dir, TUNED_FOREST)


def lof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local outlier factor scores against each run's training rows."""
    return _single(spark, data_dir, "lof")


def ocsvm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-class SVM scores of standardised features."""
    return _single(spark, data_dir, "ocsvm")


def contamination_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and quantile-calibrated detector: the offset subtracted from raw scores."""
    training = _training(spark, data_dir)
    parts = []
    for model in ("isolation_forest", "lof", TUNED_FOREST):
        vs = vector_scores(training, model)
        parts.append(vs.select("run_id", F.lit(model).alias("model"), "offset").distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("contamination", F.lit(CONTAMINATION))


def score_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long score table of the three main detectors fitted on training rows."""
    return score_table(_training(spark, data_dir))


def ensemble_majority_vote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority vote of forest, LOF and SVM per row."""
    return ensemble_majority_vote(score_table(_training(spark, data_dir)))


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison of all detectors per run, F1 descending."""
    return model_comparison(_training(spark, data_dir)).orderBy("run_id", F.col("f1").desc(), "model")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation importance of each feature for each learned detector's scores."""
    training = _training(spark, data_dir)
    scores = materialize(score_table(training))
    scores = scores.unionByName(ensemble_majority_vote(scores))
    joined = scores.join(training.select("run_id", "ip", "window", *FEATURE_COLUMNS), ["run_id", "ip", "window"])
    return imp.feature_importance(joined)


def offline_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole offline job; writes features, training rows, scores, comparison, curves, importance, summary.

    The training frame and the score table are written once and re-read, so
    the detectors are fitted a single time for all outputs.  Every output is
    one table with the run as a column (no folder per run).  Returns the
    comparison rows, F1 descending within each run.
    """
    out = out_dir or work_path(spark, "offline_evaluation")
    keys = ["run_id"]
    training = written(spark, _training(spark, data_dir), f"{out}/training_frame")
    models = [*MAIN_MODELS, TUNED_FOREST]
    scores = written(spark, score_table(training, keys, models), f"{out}/scores")
    columns = [*keys, "ip", "window", "model", "y_true", "score", "y_pred"]
    learned = scores.unionByName(ensemble_majority_vote(scores, keys)).select(*columns)
    rule_rows = offline.rule_scored_rows(training.drop("is_train", "evaluation_mode", "train_samples"), keys)
    # Computed once for all outputs, so that no plan holds the joins of all steps before it.
    every = materialize(learned.unionByName(rule_rows.select(*columns)))
    sweep = materialize(ev.threshold_sweep(every, keys))
    write_table(ev.roc_curve(sweep, keys), f"{out}/roc_curve")
    write_table(ev.pr_curve(sweep, keys), f"{out}/pr_curve")
    features = training.select(*keys, "ip", "window", *FEATURE_COLUMNS)
    write_table(imp.feature_importance(every.where(F.col("model") != RULE_MODEL).join(features, [*keys, "ip", "window"]), keys), f"{out}/feature_importance")
    write_table(offline.run_summary(training, keys), f"{out}/run_summary")
    info = run_info(training, keys, [*models, ENSEMBLE]).unionByName(offline.rule_run_info(rule_rows, keys))
    comparison = ev.comparison_rows(every, info, keys, sweep=sweep)
    back = written(spark, comparison, f"{out}/model_comparison")
    return back.orderBy("run_id", F.col("f1").desc(), "model")


def live_frame(spark: SparkSession, data_dir: str, window_size: float = WINDOW_SIZE) -> DataFrame:
    """Feature rows of the valid JSON log lines, all of them training rows, computed once.

    Runs with fewer than two feature rows are skipped.
    """
    records = lines.ingest_access_lines(read_table(spark, data_dir, "access_lines"))
    features = materialize(feat.window_features(records.drop("line_no"), window_size))
    return offline.eligible_rows(features, ["run_id"], MIN_ONLINE_ROWS).withColumns(
        {"is_train": F.lit(True), "y_true": F.lit(0), "evaluation_mode": F.lit(MODE_IN_SAMPLE)}
    )


def in_sample_scores(frame: DataFrame, model: str) -> DataFrame:
    """Every row of ``frame`` scored by a detector fitted on the same rows; LOF uses ``k = max(1, min(20, n - 1))`` here."""
    vs = lof_scores(frame, ["run_id"], k_floor=1) if model == "lof" else vector_scores(frame, model)
    return rows_with_scores(frame, vs, model, ["run_id"]).drop("y_true")


def score_in_sample(
    spark: SparkSession,
    data_dir: str,
    model: str = "isolation_forest",
    window_size: float = WINDOW_SIZE,
) -> DataFrame:
    """Fit and score one detector on the same rows per live log, as the live detector does."""
    return in_sample_scores(live_frame(spark, data_dir, window_size), model)


def apply_threshold(spark: SparkSession, data_dir: str, models: Sequence[str] = MAIN_MODELS) -> DataFrame:
    """In-sample live scores of each detector, flagged with its tuned threshold of the latest archived comparison.

    The threshold (with its fallback) is one looked-up row per detector; only
    anomalies (``score >= threshold``) are kept.
    """
    from loglens.plans.reports import lookup_threshold

    frame = live_frame(spark, data_dir)
    parts = []
    for model in models:
        threshold = lookup_threshold(spark, data_dir, model).select("threshold", "reason")
        flagged = in_sample_scores(frame, model).crossJoin(threshold).where(F.col("score") >= F.col("threshold"))
        parts.append(flagged.select("run_id", "ip", "window", "model", "score", "threshold", "reason"))
    return reduce(DataFrame.unionByName, parts)
