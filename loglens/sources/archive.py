"""Archived experiment results: per-run comparison rows and curve points.

The archive stores every metric as text, as the per-run comparison files
did.  ``collect_runs`` types it once (lenient: unreadable text is null) and
tags each row with its run's scenario, run number and seed from the run
manifest.  The manifest has one row per run, so the join is broadcast by
adaptive execution when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.constants import ALL_MODELS, COMPARISON_COLUMNS, MAIN_MODELS
from loglens.functions.scalars import lenient_double, lenient_long
from loglens.sources.tables import write_table

RATE_COLUMNS = (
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
COUNT_COLUMNS = (
    "true_negatives",
    "false_positives",
    "false_negatives",
    "true_positives",
    "best_true_negatives",
    "best_false_positives",
    "best_false_negatives",
    "best_true_positives",
    "train_samples",
)
def typed_comparisons(comparisons: DataFrame) -> DataFrame:
    """Comparison rows kept as text, with rates as doubles and counts as longs; text that is no finite number is null."""
    return comparisons.withColumns({c: lenient_double(c) for c in RATE_COLUMNS} | {c: lenient_long(c) for c in COUNT_COLUMNS})


def collect_runs(comparisons: DataFrame, manifest: DataFrame, keep_run_id: bool = False) -> DataFrame:
    """All archived comparison rows, typed, with scenario, run and seed.

    Rates become doubles and counts longs when their trimmed text reads as a
    finite number, else null.  Rows of runs missing from the manifest drop.
    """
    runs = manifest.select("run_id", "scenario", F.col("run").cast("int"), F.col("seed").cast("long"), "started_at")
    out = typed_comparisons(comparisons).join(runs, "run_id")
    extra = ["run_id", "started_at"] if keep_run_id else []
    return out.select("scenario", "run", "seed", *COMPARISON_COLUMNS, *extra)


def load_runs(all_runs: DataFrame, extended: bool = False, check: bool = True) -> DataFrame:
    """Rows of the main models (all six when ``extended``), with missing default counts as 0.

    Raises ``ValueError`` when no row remains (one ``limit(1)`` probe).
    """
    models = ALL_MODELS if extended else MAIN_MODELS
    rows = all_runs.where(F.col("model").isin(*models)).select(
        "scenario",
        "run",
        "seed",
        "model",
        "precision",
        "recall",
        "f1",
        "accuracy",
        "roc_auc",
        "pr_auc",
        "best_f1",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("true_negatives", "false_positives", "false_negatives", "true_positives")
        ],
    )
    if check and rows.isEmpty():
        raise ValueError("no archived comparison rows of the requested models")
    return rows


def curve_points(curves: DataFrame, manifest: DataFrame) -> DataFrame:
    """Archived curve points tagged with scenario and run."""
    runs = manifest.select("run_id", "scenario", F.col("run").cast("int"))
    return curves.join(runs, "run_id")


def archive_runs(
    comparisons: DataFrame, curves: DataFrame, manifest: DataFrame, out_dir: str
) -> DataFrame:
    """Write comparisons, ROC and PR points as folders partitioned by scenario and run.

    Writes use dynamic partition overwrite, so rewriting one (scenario, run)
    replaces only that partition.  Returns rows written per (scenario, run,
    kind).
    """
    all_runs = collect_runs(comparisons, manifest)
    tagged = curve_points(curves, manifest)
    parts = {
        "comparison": all_runs,
        "roc": tagged.where(F.col("curve") == "roc").select(
            "scenario", "run", "model", "point_index", "x", "y", "area"
        ),
        "pr": tagged.where(F.col("curve") == "pr").select(
            "scenario", "run", "model", "point_index", "x", "y", "area"
        ),
    }
    counts = []
    for kind, df in parts.items():
        write_table(df, f"{out_dir}/{kind}", ["scenario", "run"], dynamic=True)
        counts.append(
            df.groupBy("scenario", "run").agg(F.count(F.lit(1)).alias("rows")).withColumn("kind", F.lit(kind))
        )
    union = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return union.select("scenario", "run", "kind", F.col("rows").cast("long"))
