"""Jobs over the archive of earlier experiment runs (comparisons and curves).

Each takes ``(spark, data_dir)`` and returns a DataFrame; report jobs that
produce files write them below ``out_dir`` (default: a fresh folder in the
shared work folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.constants import FALLBACK_THRESHOLD, DEFAULT_ONLINE_MODEL
from loglens.operators import reports as rp
from loglens.session import list_many_folders_per_task, work_path
from loglens.sources import archive, results
from loglens.sources.tables import read_table, write_table, written


def _manifest(spark, data_dir):
    return read_table(spark, data_dir, "run_manifest")


def all_runs_of(spark: SparkSession, data_dir: str, keep_run_id: bool = False) -> DataFrame:
    return archive.collect_runs(
        read_table(spark, data_dir, "run_comparisons"), _manifest(spark, data_dir), keep_run_id
    )


def runs_of(spark: SparkSession, data_dir: str, extended: bool = False, check: bool = True) -> DataFrame:
    return archive.load_runs(all_runs_of(spark, data_dir), extended, check)


def _out(spark, out_dir, name):
    return out_dir or work_path(spark, name)


def collect_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The all-runs table (typed comparisons with scenario, run, seed), written with a folder per scenario and run."""
    list_many_folders_per_task(spark)
    rows = all_runs_of(spark, data_dir).repartition("scenario", "run")
    return written(spark, rows, _out(spark, out_dir, "collect_runs"), ["scenario", "run"])


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-model rows for reports; fails when none remain."""
    return runs_of(spark, data_dir)


def archive_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comparison, ROC and PR files per (scenario, run); returns rows written per kind."""
    return archive.archive_runs(
        read_table(spark, data_dir, "run_comparisons"),
        read_table(spark, data_dir, "run_curves"),
        _manifest(spark, data_dir),
        _out(spark, out_dir, "archive_runs"),
    )


def scenario_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per scenario and main model: mean and spread of F1, tuned F1 and areas; written."""
    stats = rp.scenario_stats(runs_of(spark, data_dir))
    back = written(spark, stats, _out(spark, out_dir, "scenario_stats"))
    return back.orderBy("scenario", F.col("mean_f1").desc_nulls_last(), "model")


def scenario_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Models ranked within each scenario with printable scores; written."""
    ranked = rp.scenario_ranking(rp.scenario_stats(runs_of(spark, data_dir)))
    return written(spark, ranked, _out(spark, out_dir, "scenario_ranking")).orderBy("scenario", "position")


def overall_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Main models ranked over all archived runs by mean F1; written."""
    ranking = rp.overall_ranking(runs_of(spark, data_dir))
    return written(spark, ranking, _out(spark, out_dir, "overall_ranking")).orderBy("rank")


def best_per_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top main model of each scenario."""
    return rp.best_per_scenario(rp.scenario_stats(runs_of(spark, data_dir)))


def best_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best default and calibrated models and archive coverage."""
    return rp.best_overall(runs_of(spark, data_dir))


def confusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean default confusion counts per scenario and main model."""
    return rp.confusion_summary(runs_of(spark, data_dir))


def tuned_confusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean best-threshold confusion counts per scenario and main model."""
    return rp.tuned_confusion_summary(all_runs_of(spark, data_dir))


def interpolate_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived curve resampled onto the 201-point grid."""
    return rp.interpolate_curves(read_table(spark, data_dir, "run_curves"))


def _average_curves(spark, data_dir, runs):
    grid = rp.interpolate_curves(read_table(spark, data_dir, "run_curves"))
    manifest = _manifest(spark, data_dir).select("run_id", "scenario", F.col("run").cast("int"))
    tagged = grid.join(manifest, "run_id").join(
        runs.select("scenario", "run", "model").distinct(), ["scenario", "run", "model"], "left_semi"
    )
    return rp.average_curves(tagged, runs)


def average_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ROC and PR curves per scenario and main model with a one-deviation band."""
    return _average_curves(spark, data_dir, runs_of(spark, data_dir))


def choose_model(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """The requested model (must be archived) or the overall leader."""
    runs = runs_of(spark, data_dir)
    return rp.choose_model(runs, rp.overall_ranking(runs), model)


def tuning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default against tuned means per main model and metric."""
    return rp.tuning_impact(all_runs_of(spark, data_dir))


def batch_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the all-runs table."""
    return rp.batch_overview(all_runs_of(spark, data_dir))


def tuning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent F1 gain and false-positive reduction of tuning, per comparison row."""
    return rp.tuning_gain(all_runs_of(spark, data_dir))


def headline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard headline model."""
    ranking = rp.overall_ranking(runs_of(spark, data_dir, check=False))
    return rp.headline_model(ranking, all_runs_of(spark, data_dir, keep_run_id=True))


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's metrics in the most recent archived run."""
    return rp.latest_metrics(all_runs_of(spark, data_dir, keep_run_id=True))


def tuned_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, models ranked by tuned F1."""
    return rp.tuned_leaderboard(all_runs_of(spark, data_dir))


def lookup_threshold(
    spark: SparkSession,
    data_dir: str,
    model: str = DEFAULT_ONLINE_MODEL,
    fallback: float = FALLBACK_THRESHOLD,
) -> DataFrame:
    """The alert threshold of ``model`` from the latest archived comparison, with the reason."""
    rows = all_runs_of(spark, data_dir, keep_run_id=True)
    latest = rp.latest_run(rows).select("run_id")
    found = (
        rows.join(latest, "run_id", "left_semi")
        .where(F.col("model") == model)
        .agg(F.count(F.lit(1)).alias("_n"), F.first("best_threshold", ignorenulls=True).alias("_t"))
    )
    return found.select(
        F.lit(model).alias("model"),
        F.when(F.col("_t").isNotNull(), F.col("_t")).otherwise(F.lit(float(fallback))).alias("threshold"),
        F.when(F.col("_n") == 0, F.lit("model_not_found_in_comparison"))
        .when(F.col("_t").isNull(), F.lit("threshold_not_available"))
        .otherwise(F.lit("comparison_file"))
        .alias("reason"),
    )


def batch_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole cross-run report: writes every report table, returns the overall ranking.

    The typed all-runs table is written once and every report reads that
    table, so the text archive is parsed a single time.
    """
    out = _out(spark, out_dir, "batch_report")
    all_runs = written(spark, all_runs_of(spark, data_dir), f"{out}/all_runs", ["scenario"])
    runs = archive.load_runs(all_runs)
    stats = rp.scenario_stats(runs)
    tables = {
        "scenario_stats": stats,
        "scenario_ranking": rp.scenario_ranking(stats),
        "confusion_summary": rp.confusion_summary(runs),
        "tuned_confusion_summary": rp.tuned_confusion_summary(all_runs),
        "average_curves": _average_curves(spark, data_dir, runs),
        "best_per_scenario": rp.best_per_scenario(stats),
        "best_overall": rp.best_overall(runs),
        "tuning_impact": rp.tuning_impact(all_runs),
    }
    for name, df in tables.items():
        write_table(df, f"{out}/{name}")
    ranking = rp.overall_ranking(runs)
    return written(spark, ranking, f"{out}/overall_ranking").orderBy("rank")


def load_result_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Turn an archive of result CSV files into the all-runs and curve tables, and say what each run has.

    Reads ``<folder>/<scenario>/run_<run>_model_comparison.csv`` and the two
    curve files beside it.  Writes ``all_runs``, ``roc`` and ``pr`` below
    ``out_dir``, with a folder per scenario.  Returns a row per (scenario,
    run, model) found in any file: its main metrics and its number of curve points.
    """
    out = _out(spark, out_dir, "load_result_files")
    keys = ["scenario", "run", "model"]
    metrics = ["f1", "best_f1", "roc_auc", "pr_auc", "false_positives"]
    found = written(spark, results.read_run_comparisons(spark, folder), f"{out}/all_runs", ["scenario"])
    found = found.select(*keys, *metrics, F.lit(0).alias("roc_points"), F.lit(0).alias("pr_points"))
    for curve in results.CURVE_FILES:
        points = written(spark, results.read_run_curves(spark, folder, curve), f"{out}/{curve}", ["scenario"])
        found = found.unionByName(points.select(*keys, F.lit(1).alias(f"{curve}_points")), allowMissingColumns=True)
    # Comparison files hold a model once, so the largest value is the only one.
    totals = [F.coalesce(F.sum(f"{curve}_points"), F.lit(0)).alias(f"{curve}_points") for curve in results.CURVE_FILES]
    return found.groupBy(*keys).agg(*[F.max(m).alias(m) for m in metrics], *totals)
