"""Studies over all labelled runs: thresholds on unseen runs, attack styles, repeated experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.constants import ALL_MODELS, COMPARISON_COLUMNS, MAIN_MODELS
from loglens.operators import evaluation as ev
from loglens.operators import features as feat
from loglens.operators import labels as lab
from loglens.operators import reports as rp
from loglens.operators import validation as val
from loglens.plans import detection, offline, traffic
from loglens.session import materialize, work_path
from loglens.sources import archive
from loglens.sources.tables import dealt, path_exists, read_table, write_table, written

SCORED = ("run_id", "ip", "window", "model", "y_true", "score", "y_pred")
RUN = ("scenario", "run", "run_id")
CURVE_SCHEMA = "model string, point_index long, x double, y double, area double"
COMPARISON_SCHEMA = "seed long, " + ", ".join(
    f"{c} {'double' if c in archive.RATE_COLUMNS else 'long' if c in archive.COUNT_COLUMNS else 'string'}" for c in COMPARISON_COLUMNS
)


def _rule_rows(training: DataFrame) -> DataFrame:
    return offline.rule_scored_rows(training.drop("is_train", "evaluation_mode", "train_samples"))


def _scored(training: DataFrame) -> DataFrame:
    """Every feature row scored by the three main detectors and the rule, computed once."""
    return materialize(detection.score_table(training).select(*SCORED).unionByName(_rule_rows(training).select(*SCORED)))


def validate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the mean tuned threshold of all other runs works on a run, per run and detector.

    ``own_best_f1`` is what the run's own best threshold reaches, so the gap
    to ``f1`` is the price of not having labels for the run.
    """
    sweep = materialize(ev.threshold_sweep(_scored(materialize(traffic.training_of(spark, data_dir)))))
    best = materialize(ev.best_f1_threshold(sweep))
    tested = val.metrics_at(sweep, val.thresholds_of_others(best))
    return tested.join(best.select("run_id", "model", F.col("best_f1").alias("own_best_f1")), ["run_id", "model"]).select(
        "run_id", "model", "other_runs", "threshold", "true_negatives", "false_positives", "false_negatives", "true_positives",
        "precision", "recall", "f1", "own_best_f1",
    )


def detection_by_attack_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which styles of attack each detector catches at its default cutoff, over all runs."""
    scored = _scored(materialize(traffic.training_of(spark, data_dir)))
    return val.detection_by_style(val.attacked_windows(traffic.traffic_labels(spark, data_dir)), scored)


def _evaluate(spark: SparkSession, data_dir: str, runs: DataFrame, out: str) -> None:
    """Fit and evaluate all six detectors on ``runs``; write curves and, last, comparison rows, with a folder per run."""
    log, labels = (t.join(runs, "run_id", "left_semi") for t in (traffic.access_log(spark, data_dir), traffic.traffic_labels(spark, data_dir)))
    features, targets = materialize(feat.window_features(log)), materialize(lab.label_targets(labels))
    training = materialize(lab.training_frame(lab.labelled_features(features, targets), targets))
    models = [*MAIN_MODELS, detection.TUNED_FOREST]
    learned = materialize(detection.score_table(training, models=models))
    rule = _rule_rows(training)
    scored = learned.unionByName(detection.ensemble_majority_vote(learned)).select(*SCORED).unionByName(rule.select(*SCORED))
    scored = materialize(scored)
    info = detection.run_info(training, ["run_id"], [*models, detection.ENSEMBLE]).unionByName(offline.rule_run_info(rule, ["run_id"]))
    sweep = materialize(ev.threshold_sweep(scored))
    results = {
        "roc": ev.roc_curve(sweep).toDF("run_id", "model", "point_index", "x", "y", "area"),
        "pr": ev.pr_curve(sweep).toDF("run_id", "model", "point_index", "x", "y", "area"),
        "comparison": ev.comparison_rows(scored, info, sweep=sweep).join(runs.select("run_id", "seed"), "run_id"),
    }
    for name, rows in results.items():
        tagged = rows.join(runs.select(*RUN), "run_id")
        write_table(dealt(tagged, *RUN), f"{out}/{name}", RUN, dynamic=True)


def _archived(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written with a folder per run; the schema also holds where no run has left a file."""
    return spark.read.schema(f"scenario string, run int, run_id long, {schema}").parquet(path)


def experiment_study(spark: SparkSession, data_dir: str, out_dir: str | None = None, parts: int = 1) -> DataFrame:
    """Evaluate every run of the manifest with six detectors and rank them per scenario.

    Writes ``comparison``, ``roc`` and ``pr`` below ``out_dir`` with a folder
    per run, then from these ``all_runs``, ``scenario_ranking``,
    ``overall_ranking``, ``average_curves`` and ``tuning_impact``.  Runs that
    ``out_dir`` already holds are not fitted again, so a stopped study goes on
    where it was and a later one adds new runs.  Runs are evaluated in
    ``parts`` portions: with more of them, less is lost when a study stops.
    """
    out = out_dir or work_path(spark, "experiment_study")
    manifest = read_table(spark, data_dir, "run_manifest").select(
        "run_id", "scenario", F.col("run").cast("int"), F.col("seed").cast("long")
    ).join(traffic.access_log(spark, data_dir).select("run_id").distinct(), "run_id", "left_semi")
    manifest = materialize(manifest)
    for part in range(parts):
        runs = manifest.where(F.pmod(F.xxhash64("run_id"), F.lit(parts)) == part)
        # A run's comparison rows are written last, so a run that has them is complete.
        begun = path_exists(spark, f"{out}/comparison")
        if begun:
            runs = materialize(runs.join(_archived(spark, f"{out}/comparison", COMPARISON_SCHEMA), "run_id", "left_anti"))
        if not begun or not runs.isEmpty():
            _evaluate(spark, data_dir, runs, out)
    all_runs = written(spark, _archived(spark, f"{out}/comparison", COMPARISON_SCHEMA).select("scenario", "run", "seed", *COMPARISON_COLUMNS), f"{out}/all_runs")
    stats = materialize(rp.scenario_stats(all_runs))
    ranking = written(spark, rp.scenario_ranking(stats), f"{out}/scenario_ranking")
    write_table(rp.overall_ranking(all_runs), f"{out}/overall_ranking")
    write_table(rp.tuning_impact(all_runs, ALL_MODELS), f"{out}/tuning_impact")
    curves = [_archived(spark, f"{out}/{name}", CURVE_SCHEMA).withColumn("curve", F.lit(name)) for name in ("roc", "pr")]
    points = curves[0].unionByName(curves[1])
    grid = rp.interpolate_curves(points).join(manifest.select(*RUN), "run_id")
    write_table(rp.average_curves(grid, all_runs), f"{out}/average_curves")
    places = ranking.select("scenario", "position", "model", "winner")
    numbers = [c for c in stats.columns if c not in ("scenario", "model")]
    return places.join(stats, ["scenario", "model"]).select(*places.columns, *numbers)
