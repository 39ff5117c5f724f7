"""Jobs over the experiment access logs and their label logs.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Jobs whose result is also a product
(curves, comparison rows, importance) write it below ``out_dir`` (default:
a fresh folder in the shared work folder) and return the table read back.
Results are written as single tables with ``run_id`` as a column, not one
folder per run: the run count grows with the data, and a folder per run
would leave many tiny files; readers of one run filter on ``run_id``, which
Parquet row-group statistics serve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import drift as dr
from loglens.operators import evaluation as ev
from loglens.operators import features as feat
from loglens.operators import importance as imp
from loglens.operators import labels as lab
from loglens.plans import offline
from loglens.session import materialize, work_path
from loglens.sources.tables import read_table, written

KEYS = ("run_id",)


def access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def traffic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_labels")


def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.window_features(access_log(spark, data_dir))


def targets_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.label_targets(traffic_labels(spark, data_dir))


def inputs_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Window features and label targets, each computed once.

    Labelling derives several tables from both (attack pairs, attack and
    normal windows, per-run flags); checkpointing them keeps every
    derivation reading these small tables instead of re-aggregating the raw
    access and label logs.
    """
    return materialize(features_of(spark, data_dir)), materialize(targets_of(spark, data_dir))


def labelled_of(spark: SparkSession, data_dir: str) -> DataFrame:
    features, targets = inputs_of(spark, data_dir)
    return lab.labelled_features(features, targets)


def training_of(spark: SparkSession, data_dir: str) -> DataFrame:
    features, targets = inputs_of(spark, data_dir)
    return lab.training_frame(lab.labelled_features(features, targets), targets)


def rule_scored_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows of the rule detector, computed once: every evaluation output reads them."""
    return materialize(offline.rule_scored_rows(labelled_of(spark, data_dir)))


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or work_path(spark, name)


# --- features ---------------------------------------------------------------


def require_log_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per required access-log column; fails naming any missing one."""
    return feat.require_log_columns(access_log(spark, data_dir))


def normalize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, normalised access records with error flag and 10-second window id."""
    return feat.normalize_logs(access_log(spark, data_dir))


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 traffic features per (run, client, 10-second window)."""
    return features_of(spark, data_dir)


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered 13-double feature vector per (run, client, window)."""
    return feat.feature_vector(features_of(spark, data_dir))


def rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold-rule score and prediction per (run, client, window)."""
    return feat.rule_scores(features_of(spark, data_dir))


def eligible_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per run and whether it can be evaluated offline / refitted online."""
    return feat.eligible_runs(features_of(spark, data_dir))


# --- labels and training rows -------------------------------------------------


def label_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled windows and (client, window) pairs per run."""
    return targets_of(spark, data_dir).select("run_id", "label", "window", "client_ip")


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with ground truth ``y_true`` and the run's label source."""
    return labelled_of(spark, data_dir)


def warmup_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of the normal warm-up before each run's first attack window."""
    return lab.warmup_baseline(*inputs_of(spark, data_dir))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-row flag, evaluation mode and training size per feature row of eligible runs."""
    return training_of(spark, data_dir).select(
        "run_id", "ip", "window", "y_true", "is_train", "evaluation_mode", "train_samples"
    )


# --- drift ---------------------------------------------------------------------


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored feature vectors against each run's training rows."""
    return dr.standardize(training_of(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and feature, drift of all traffic from the training baseline."""
    return dr.feature_drift(training_of(spark, data_dir))


def global_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean feature drift per run."""
    return dr.global_drift(dr.feature_drift(training_of(spark, data_dir)))


def detect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift flag, global score and per-feature scores per run."""
    return dr.detect_drift(dr.feature_drift(training_of(spark, data_dir)))


# --- rule baseline evaluation ----------------------------------------------------


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the rule detector per run."""
    return ev.confusion_counts(rule_scored_of(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of the rule detector per run."""
    return ev.classification_metrics(rule_scored_of(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """True / false positives at every distinct rule-score threshold per run."""
    return ev.threshold_sweep(rule_scored_of(spark, data_dir)).select(
        "run_id", "model", "threshold", "tp", "fp", "positives", "negatives"
    )


def roc_curve(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """ROC points of the rule detector per run, written with a folder per run."""
    sweep = materialize(ev.threshold_sweep(rule_scored_of(spark, data_dir)))
    pts = ev.roc_curve(sweep)
    return written(spark, pts.repartition("run_id"), _out(spark, out_dir, "roc_curve"), ["run_id"])


def pr_curve(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Precision-recall points of the rule detector per run, written with a folder per run."""
    sweep = materialize(ev.threshold_sweep(rule_scored_of(spark, data_dir)))
    pts = ev.pr_curve(sweep)
    return written(spark, pts.repartition("run_id"), _out(spark, out_dir, "pr_curve"), ["run_id"])


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR areas of the rule detector per run."""
    return ev.curve_areas(ev.threshold_sweep(rule_scored_of(spark, data_dir)))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-F1 threshold of the rule detector per run, with tuned confusion counts."""
    return ev.best_f1_threshold(ev.threshold_sweep(rule_scored_of(spark, data_dir)))


def rule_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rule baseline's comparison row per run, written with a folder per run, F1 descending."""
    rows = offline.rule_evaluation(materialize(labelled_of(spark, data_dir)))
    back = written(spark, rows.repartition("run_id"), _out(spark, out_dir, "rule_evaluation"), ["run_id"])
    return back.orderBy(F.col("f1").desc(), "run_id")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per evaluated run."""
    return offline.run_summary(training_of(spark, data_dir))


def rule_feature_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """How strongly each feature tracks the rule score per run, written as a table."""
    shares = imp.feature_importance(rule_scored_of(spark, data_dir))
    return written(spark, shares, _out(spark, out_dir, "rule_feature_importance"))


def flagged_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which clients looked hostile, and when: rule-flagged (run, client, window) rows with their evidence."""
    features = features_of(spark, data_dir)
    score = feat.rule_score_column()
    return features.where(score >= 1.0).select(
        "run_id",
        "ip",
        "window",
        score.alias("score"),
        "requests_per_window",
        "failed_logins",
        "failed_login_ratio",
        "error_requests",
    )
