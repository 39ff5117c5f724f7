"""Report, vote and scaling values worked out by hand on small built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.constants import FEATURE_COLUMNS
from loglens.operators import reports as rp
from loglens.operators.drift import standardize
from loglens.operators.features import feature_vector
from loglens.plans.detection import ensemble_majority_vote


@pytest.fixture(scope="module")
def runs(spark):
    """Made-up results of three detectors in two scenarios."""
    rows = [
        ("calm", 1, "lof", 0.50, 0.90, 4, 2),
        ("calm", 1, "ocsvm", 0.70, 0.75, 2, None),
        ("storm", 2, "lof", 0.40, 0.80, 6, 4),
        ("storm", 2, "ocsvm", 0.40, None, 8, 1),
        ("storm", 2, "isolation_forest", None, 0.10, 1, 1),
    ]
    schema = "scenario string, run int, model string, f1 double, best_f1 double, false_positives long, best_false_positives long"
    others = {c: F.lit(None).cast("double") for c in ("roc_auc", "pr_auc")}
    others |= {f"best_{c}": F.lit(3) for c in ("true_negatives", "false_negatives", "true_positives")}
    others |= {"best_threshold": F.col("best_f1") / 2, "best_precision": F.lit(0.5)}
    return spark.createDataFrame(rows, schema).withColumns(others)


def test_best_models(runs):
    best = rp.best_overall(runs).first()
    assert (best.best_default_model, best.best_default_f1) == ("ocsvm", pytest.approx(0.55))
    assert (best.best_calibrated_model, best.best_calibrated_f1) == ("lof", pytest.approx(0.85))
    assert (best.evaluations, best.scenarios, best.models) == (5, ["calm", "storm"], ["isolation_forest", "lof", "ocsvm"])
    # Both reach 0.4 in the storm; the name decides.
    winners = {r.scenario: (r.model, r.mean_f1) for r in rp.best_per_scenario(rp.scenario_stats(runs)).collect()}
    assert winners == {"calm": ("ocsvm", 0.7), "storm": ("lof", 0.4)}


def test_tuned_confusion_ignores_missing_counts(runs):
    means = {(r.scenario, r.model): (r.mean_best_fp, r.mean_best_tp) for r in rp.tuned_confusion_summary(runs).collect()}
    assert means["calm", "ocsvm"] == (None, 3.0)
    assert means["storm", "lof"] == (4.0, 3.0)


def test_tuned_leaderboard(runs):
    board = {(r.run, r.position): (r.model, r.is_leader, r.best_threshold) for r in rp.tuned_leaderboard(runs).collect()}
    assert board == {
        (1, 1): ("lof", True, 0.45),
        (1, 2): ("ocsvm", False, None),
        (2, 1): ("lof", True, 0.4),
        (2, 2): ("isolation_forest", False, None),
        (2, 3): ("ocsvm", False, None),
    }


def test_latest_metrics_takes_the_last_started_run(runs):
    started = F.when(F.col("run") == 1, F.lit(dt.datetime(2025, 5, 2))).otherwise(F.lit(dt.datetime(2025, 5, 1)))
    names = ("label_source", "evaluation_mode", "precision", "recall", "accuracy", "best_recall")
    timed = runs.withColumns({c: F.lit(None).cast("string") for c in names} | {"run_id": F.col("run") + 10, "started_at": started})
    assert {(r.model, r.f1) for r in rp.latest_metrics(timed).collect()} == {("lof", 0.5), ("ocsvm", 0.7)}


def test_majority_vote(spark):
    votes = {"two": (1, 0, 1), "one": (0, 0, 1), "none": (0, 0, 0)}
    models = ("isolation_forest", "lof", "ocsvm")
    rows = [(1, ip, 5, m, 1, float(i), v) for ip, flags in votes.items() for i, (m, v) in enumerate(zip(models, flags, strict=True))]
    rows += [(1, "partial", 5, "lof", 0, 1.0, 1), (1, "partial", 5, "ocsvm", 0, 1.0, 1)]
    scores = spark.createDataFrame(rows, "run_id long, ip string, window long, model string, y_true int, score double, y_pred int")
    found = {r.ip: (r.y_pred, r.score, r.y_true) for r in ensemble_majority_vote(scores).collect()}
    assert found == {"two": (1, 1.0, 1), "one": (0, 1.0, 1), "none": (0, 1.0, 1)}


def test_standardize_uses_training_rows_only(spark):
    rows = [(1, "a", 0, 2.0, 7.0, True), (1, "b", 0, 6.0, 7.0, True), (1, "c", 0, 10.0, 9.0, False)]
    frame = spark.createDataFrame(rows, "run_id long, ip string, window long, x double, y double, is_train boolean")
    # x: mean 4, deviation 2; y never changes in training, so its scale is 1.
    scaled = {r.ip: r.z for r in standardize(frame, features=("x", "y")).collect()}
    assert scaled == {"a": [-1.0, 0.0], "b": [1.0, 0.0], "c": [3.0, 2.0]}


def test_feature_vector_order(spark):
    names = sorted(FEATURE_COLUMNS)
    row = spark.range(1).select(F.lit(1).alias("run_id"), F.lit("a").alias("ip"), F.lit(0).alias("window"), *[F.lit(i).alias(c) for i, c in enumerate(names)])
    assert feature_vector(row).first().features == [float(names.index(c)) for c in FEATURE_COLUMNS]
