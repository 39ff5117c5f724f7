"""Cross-run statistics, rankings and dashboard figures over the all-runs table.

Inputs are ``collect_runs`` / ``load_runs`` rows (one per archived run and
model).  Statistics are ordinary grouped aggregates; rankings are windows
over the small aggregated tables (scenarios x models), never over rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.constants import CURVE_GRID_POINTS, MAIN_MODELS
from loglens.functions.scalars import count_delta, mean_pm_std, percent_delta
from loglens.operators.ordered import next_rows

STAT_METRICS = ("f1", "best_f1", "roc_auc", "pr_auc")


def _stats(rows: DataFrame, group: Sequence[str], one_value_std_zero: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("runs")]
    for m in STAT_METRICS:
        aggs += [
            F.avg(m).alias(f"mean_{m}"),
            F.stddev_samp(m).alias(f"_sd_{m}"),
            F.count(m).alias(f"_n_{m}"),
        ]
    out = rows.groupBy(*group).agg(*aggs)
    cols = [*group, F.col("runs").cast("long")]
    for m in STAT_METRICS:
        std = F.col(f"_sd_{m}")
        if one_value_std_zero:
            std = F.when(F.col(f"_n_{m}") == 1, F.lit(0.0)).otherwise(std)
        else:
            std = F.when(F.col(f"_n_{m}") >= 2, std)
        cols += [F.col(f"mean_{m}"), std.alias(f"std_{m}")]
    return out.select(*cols)


def scenario_stats(runs: DataFrame) -> DataFrame:
    """Per (scenario, model): run count and mean / sample std of F1, tuned F1 and both areas.

    A single value has deviation 0; no values give nulls.
    """
    return _stats(runs, ["scenario", "model"], one_value_std_zero=True).orderBy(
        "scenario", F.col("mean_f1").desc_nulls_last(), "model"
    )


def scenario_ranking(stats: DataFrame) -> DataFrame:
    """Position of each model within its scenario by mean F1 (nulls last, ties by name)."""
    w = Window.partitionBy("scenario").orderBy(F.col("mean_f1").desc_nulls_last(), "model")
    ranked = stats.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.select(
        "scenario",
        "position",
        "model",
        F.when(F.col("position") == 1, F.lit("yes")).otherwise(F.lit("no")).alias("winner"),
        "mean_f1",
        mean_pm_std("mean_f1", "std_f1").alias("f1_text"),
        mean_pm_std("mean_best_f1", "std_best_f1").alias("best_f1_text"),
        mean_pm_std("mean_roc_auc", "std_roc_auc").alias("roc_auc_text"),
        mean_pm_std("mean_pr_auc", "std_pr_auc").alias("pr_auc_text"),
    )


def overall_ranking(runs: DataFrame) -> DataFrame:
    """Per model over all runs: statistics (std null below two values) and rank by mean F1."""
    stats = _stats(runs, ["model"], one_value_std_zero=False)
    w = Window.orderBy(F.col("mean_f1").desc_nulls_last(), "model")
    return stats.select(F.row_number().over(w).cast("int").alias("rank"), *stats.columns)


def best_per_scenario(stats: DataFrame) -> DataFrame:
    """The position-1 model of each scenario with its mean and std F1."""
    ranked = scenario_ranking(stats).where(F.col("position") == 1).select("scenario", "model")
    return ranked.join(stats, ["scenario", "model"]).select("scenario", "model", "mean_f1", "std_f1")


def best_overall(runs: DataFrame) -> DataFrame:
    """Best default and best calibrated model by mean, with coverage facts (one row)."""
    per_model = runs.groupBy("model").agg(F.avg("f1").alias("m_f1"), F.avg("best_f1").alias("m_best"))
    inf = F.lit(float("inf"))

    def rank(col):
        return F.struct(F.coalesce(-F.col(col), inf), F.col("model"))

    picks = per_model.agg(
        F.min_by(F.struct(F.col("model"), F.col("m_f1")), rank("m_f1")).alias("d"),
        F.min_by(F.struct(F.col("model"), F.col("m_best")), rank("m_best")).alias("c"),
    )
    facts = runs.agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.sort_array(F.collect_set("scenario")).alias("scenarios"),
        F.sort_array(F.collect_set("model")).alias("models"),
    )
    return picks.crossJoin(facts).select(
        F.col("d.model").alias("best_default_model"),
        F.col("d.m_f1").alias("best_default_f1"),
        F.col("c.model").alias("best_calibrated_model"),
        F.col("c.m_best").alias("best_calibrated_f1"),
        F.col("evaluations").cast("long"),
        "scenarios",
        "models",
    )


def confusion_summary(runs: DataFrame) -> DataFrame:
    """Mean default confusion counts per (scenario, model)."""
    return runs.groupBy("scenario", "model").agg(
        F.avg("true_negatives").alias("mean_tn"),
        F.avg("false_positives").alias("mean_fp"),
        F.avg("false_negatives").alias("mean_fn"),
        F.avg("true_positives").alias("mean_tp"),
    )


def tuned_confusion_summary(all_runs: DataFrame, models: Sequence[str] = MAIN_MODELS) -> DataFrame:
    """Mean best-threshold confusion counts per (scenario, model) over non-null values."""
    return (
        all_runs.where(F.col("model").isin(*models))
        .groupBy("scenario", "model")
        .agg(
            F.avg("best_true_negatives").alias("mean_best_tn"),
            F.avg("best_false_positives").alias("mean_best_fp"),
            F.avg("best_false_negatives").alias("mean_best_fn"),
            F.avg("best_true_positives").alias("mean_best_tp"),
        )
    )


TUNING_PAIRS = (
    ("precision", "best_precision", "rate"),
    ("recall", "best_recall", "rate"),
    ("f1", "best_f1", "rate"),
    ("false_positives", "best_false_positives", "count"),
    ("false_negatives", "best_false_negatives", "count"),
)


def tuning_impact(all_runs: DataFrame, models: Sequence[str] = MAIN_MODELS) -> DataFrame:
    """Default against tuned mean per model and metric, with the printed change."""
    rows = all_runs.where(F.col("model").isin(*models))
    aggs = [
        F.count_distinct("scenario").alias("scenarios"),
        F.count(F.lit(1)).alias("evaluations"),
    ]
    for d, t, _ in TUNING_PAIRS:
        aggs += [
            F.coalesce(F.avg(F.col(d).cast("double")), F.lit(0.0)).alias(f"d_{d}"),
            F.coalesce(F.avg(F.col(t).cast("double")), F.lit(0.0)).alias(f"t_{d}"),
        ]
    wide = rows.groupBy("model").agg(*aggs)
    entries = []
    for d, _, kind in TUNING_PAIRS:
        change = percent_delta(f"d_{d}", f"t_{d}") if kind == "rate" else count_delta(f"d_{d}", f"t_{d}")
        entries.append(
            F.struct(
                F.lit(d).alias("metric"),
                F.col(f"d_{d}").alias("default_mean"),
                F.col(f"t_{d}").alias("tuned_mean"),
                change.alias("change"),
            )
        )
    return wide.select(
        "model",
        F.inline(F.array(*entries)),
        F.col("scenarios").cast("long"),
        F.col("evaluations").cast("long"),
    )


def batch_overview(all_runs: DataFrame) -> DataFrame:
    """Scenario count, distinct runs, modal runs per scenario (smallest on a tie), row count."""
    per_scenario = all_runs.groupBy("scenario").agg(F.count_distinct("run").alias("n"))
    modal = per_scenario.groupBy("n").count().agg(
        F.min_by("n", F.struct(-F.col("count"), F.col("n"))).alias("runs_per_scenario")
    )
    totals = all_runs.agg(
        F.count_distinct("scenario").alias("scenario_count"),
        F.count_distinct("scenario", "run").alias("total_runs"),
        F.count(F.lit(1)).alias("model_evaluations"),
    )
    return totals.crossJoin(modal).select(
        F.col("scenario_count").cast("long"),
        F.col("total_runs").cast("long"),
        F.col("runs_per_scenario").cast("long"),
        F.col("model_evaluations").cast("long"),
    )


def tuning_gain(all_runs: DataFrame) -> DataFrame:
    """Per comparison row: percent F1 gain and false-positive reduction of the tuned threshold."""
    f1 = F.coalesce(F.col("f1"), F.lit(0.0))
    best_f1 = F.coalesce(F.col("best_f1"), F.col("f1"), F.lit(0.0))
    fp = F.coalesce(F.col("false_positives"), F.lit(0)).cast("long")
    best_fp = F.coalesce(F.col("best_false_positives"), F.col("false_positives"), F.lit(0)).cast("long")
    gain = F.when(f1 == 0, F.lit(0.0)).otherwise(F.lit(100.0) * (best_f1 - f1) / F.abs(f1))
    reduction = F.lit(100.0) * (fp - best_fp) / F.greatest(fp, F.lit(1)).cast("double")
    return all_runs.select(
        "run",
        "model",
        F.bround(f1, 4).alias("f1"),
        F.bround(best_f1, 4).alias("best_f1"),
        F.bround(gain, 2).alias("f1_improvement_pct"),
        fp.alias("false_positives"),
        best_fp.alias("best_false_positives"),
        F.bround(reduction, 2).alias("fp_reduction_pct"),
    )


def latest_run(all_runs_with_time: DataFrame) -> DataFrame:
    """The one (run_id, run) with the largest start time (ties: largest run)."""
    runs = all_runs_with_time.select("run_id", "run", "started_at").distinct()
    return runs.agg(
        F.max_by(F.struct("run_id", "run"), F.struct("started_at", "run")).alias("r")
    ).select("r.run_id", "r.run")


def latest_metrics(all_runs_with_time: DataFrame) -> DataFrame:
    """Every model's metrics in the most recent archived run."""
    latest = latest_run(all_runs_with_time).select("run_id")
    return all_runs_with_time.join(latest, "run_id", "left_semi").select(
        "model",
        "label_source",
        "evaluation_mode",
        "precision",
        "recall",
        "f1",
        "accuracy",
        "roc_auc",
        "pr_auc",
        "best_threshold",
        "best_precision",
        "best_recall",
        "best_f1",
    )


def tuned_leaderboard(all_runs: DataFrame) -> DataFrame:
    """Per run: models by tuned F1 (nulls last, ties by name); the leader carries its threshold."""
    w = Window.partitionBy("run").orderBy(F.col("best_f1").desc_nulls_last(), "model")
    ranked = all_runs.withColumn("position", F.row_number().over(w).cast("int"))
    lead = F.col("position") == 1
    return ranked.select(
        "run",
        "position",
        "model",
        "f1",
        "best_f1",
        "false_positives",
        "best_false_positives",
        lead.alias("is_leader"),
        F.when(lead, F.col("best_threshold")).alias("best_threshold"),
        F.when(lead, F.col("best_precision")).alias("best_precision"),
    )


def headline_model(ranking: DataFrame, all_runs_with_time: DataFrame) -> DataFrame:
    """The overall leader (upper-cased, default mean F1), else the latest run's best tuned F1."""
    latest = latest_run(all_runs_with_time).select("run_id")
    latest_rows = all_runs_with_time.join(latest, "run_id", "left_semi")
    model_count = latest_rows.agg(F.count_distinct("model").alias("model_count"))
    from_latest = latest_rows.agg(
        F.min_by(
            F.struct(F.col("model"), F.bround("best_f1", 4).alias("f1")),
            F.struct(F.coalesce(-F.bround("best_f1", 4), F.lit(float("inf"))), F.col("model")),
        ).alias("b")
    ).select(F.col("b.model").alias("model"), F.col("b.f1").alias("f1"), F.lit("latest_run").alias("source"), F.lit(2).alias("_p"))
    from_rank = ranking.where(F.col("rank") == 1).select(
        F.upper("model").alias("model"), F.col("mean_f1").alias("f1"), F.lit("ranking").alias("source"), F.lit(1).alias("_p")
    )
    chosen = from_rank.unionByName(from_latest).where(F.col("model").isNotNull())
    pick = chosen.agg(F.min_by(F.struct("model", "f1", "source"), "_p").alias("h"))
    return pick.crossJoin(model_count).select(
        "h.model", "h.f1", "h.source", F.col("model_count").cast("long")
    )


def choose_model(runs: DataFrame, ranking: DataFrame, model: str | None = None) -> DataFrame:
    """The requested model (it must occur in ``runs``), else the ranking's leader."""
    spark = runs.sparkSession
    if model is not None:
        if runs.where(F.col("model") == model).isEmpty():
            raise ValueError(f"model {model!r} does not occur in the archived runs")
        return spark.createDataFrame([(model, "requested")], "model string, source string")
    return ranking.where(F.col("rank") == 1).select("model", F.lit("ranking").alias("source"))


# Bands of x used to pair curve points without one task per curve.
CURVE_BANDS = 1024


def interpolate_curves(curves: DataFrame, grid_points: int = CURVE_GRID_POINTS) -> DataFrame:
    """Resample each (run_id, model, curve) onto x = i / (grid_points - 1).

    Per distinct x the largest y is kept; the curve is extended flat to x = 0
    and x = 1; grid values interpolate linearly inside each segment.  One
    read of the points: :func:`next_rows` pairs every point with the next
    without putting a whole curve in one task, the flat ends hang off the
    first and last points, and every
    segment lists the grid indexes it covers with ``sequence`` (no join
    against the grid).
    """
    steps = grid_points - 1
    key = ["run_id", "model", "curve"]
    pts = (
        curves.where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy(*key, "x")
        .agg(F.max("y").alias("y"))
    )
    # Curve x values lie in [0, 1]; clamping keeps the band non-decreasing for any stray value.
    band = F.floor(F.least(F.greatest(F.col("x"), F.lit(0.0)), F.lit(1.0)) * F.lit(CURVE_BANDS - 1))
    paired = next_rows(pts, key, "x", ["y"], bucket_col=band).select(
        *key,
        "x",
        "y",
        F.col("next_x").alias("nx"),
        F.col("next_y").alias("ny"),
        F.col("is_first").alias("first"),
    )

    def seg(x0, y0, x1, y1):
        return F.struct(x0.alias("x0"), y0.alias("y0"), x1.alias("x1"), y1.alias("y1"))

    x, y, nx, ny = F.col("x"), F.col("y"), F.col("nx"), F.col("ny")
    none = F.lit(None).cast("double")
    head = F.when(F.col("first") & (x > 0), F.array(seg(F.lit(0.0), y, x, y))).otherwise(
        F.array().cast("array<struct<x0:double,y0:double,x1:double,y1:double>>")
    )
    body = F.when(
        nx.isNotNull(), F.array(seg(x, y, nx, ny))
    ).when(x < 1, F.array(seg(x, y, F.lit(1.0), y), seg(F.lit(1.0), y, none, none))).otherwise(
        F.array(seg(x, y, none, none))
    )
    segs = paired.select(*key, F.inline(F.concat(head, body)))
    lo = F.greatest(F.floor(F.col("x0") * steps) - 1, F.lit(0)).cast("int")
    hi_x = F.coalesce(F.col("x1"), F.col("x0"))
    hi = F.least(F.ceil(hi_x * steps) + 1, F.lit(steps)).cast("int")
    cand = segs.select(*key, "x0", "y0", "x1", "y1", F.explode(F.sequence(lo, hi)).alias("grid_index"))
    g = F.col("grid_index") / F.lit(float(steps))
    inside = F.when(F.col("x1").isNull(), g == F.col("x0")).otherwise((g >= F.col("x0")) & (g < F.col("x1")))
    value = F.when(g == F.col("x0"), F.col("y0")).otherwise(
        (F.col("y1") - F.col("y0")) / (F.col("x1") - F.col("x0")) * (g - F.col("x0")) + F.col("y0")
    )
    return cand.where(inside).select(*key, F.col("grid_index").cast("int"), g.alias("x"), value.alias("y"))


def average_curves(grid: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (scenario, model, curve, grid point): mean, population std and clipped band over runs.

    ``grid`` is :func:`interpolate_curves` output tagged with scenario and
    run; ``runs`` the ``load_runs`` rows, which give the mean areas.
    """
    pts = grid.groupBy("scenario", "model", "curve", "grid_index").agg(
        F.first("x").alias("x"),
        F.avg("y").alias("mean_y"),
        F.stddev_pop("y").alias("std_y"),
        F.count_distinct("run").alias("runs"),
    )
    auc = runs.groupBy("scenario", "model").agg(
        F.avg("roc_auc").alias("_roc"), F.avg("pr_auc").alias("_pr")
    )
    out = pts.join(auc, ["scenario", "model"], "left")
    return out.select(
        "scenario",
        "model",
        "curve",
        "grid_index",
        "x",
        "mean_y",
        "std_y",
        F.greatest(F.lit(0.0), F.col("mean_y") - F.col("std_y")).alias("lower"),
        F.least(F.lit(1.0), F.col("mean_y") + F.col("std_y")).alias("upper"),
        F.col("runs").cast("long"),
        F.when(F.col("curve") == "roc", F.col("_roc")).otherwise(F.col("_pr")).alias("mean_auc"),
    )
