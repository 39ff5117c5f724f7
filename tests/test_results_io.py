"""Round trips through the result writers and readers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from loglens.constants import COMPARISON_COLUMNS
from loglens.plans import reports
from loglens.sources.results import read_archived_curves, read_comparison_csv
from loglens.sources.tables import write_table


def test_comparison_csv_round_trip_without_tuned_counts(spark):
    rows = [("lof", "0.5", "0.25", "nan", "3", "traffic_ground_truth", "warmup_normal_baseline", "12")]
    df = spark.createDataFrame(
        rows, "model string, precision string, recall string, f1 string, true_positives string, "
        "label_source string, evaluation_mode string, train_samples string"
    )
    path = os.path.join(tempfile.mkdtemp(prefix="loglens-csv-"), "comparison")
    write_table(df, path, fmt="csv")
    back = read_comparison_csv(spark, path).collect()
    assert len(back) == 1
    r = back[0]
    assert (r.model, r.precision, r.recall, r.f1, r.true_positives, r.train_samples) == ("lof", 0.5, 0.25, None, 3, 12)
    assert r.best_true_negatives is None


def test_archive_partitions_replace_only_their_own(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="loglens-archive-"), "archive")
    counts = reports.archive_runs(spark, sf_small, out)
    total = {(r.scenario, r.run, r.kind): r.rows for r in counts.collect()}
    roc = read_archived_curves(spark, out, "roc")
    assert roc.count() == sum(v for (s, r, k), v in total.items() if k == "roc")
    # Rewrite one run's comparison partition only; every other run keeps its files.
    comp = spark.read.parquet(f"{out}/comparison")
    first = comp.select("scenario", "run").orderBy("scenario", "run").first()
    one = comp.where((F.col("scenario") == first.scenario) & (F.col("run") == first.run)).limit(1)
    write_table(one, f"{out}/comparison", ["scenario", "run"], dynamic=True)
    after = spark.read.parquet(f"{out}/comparison")
    assert after.where((F.col("scenario") == first.scenario) & (F.col("run") == first.run)).count() == 1
    others = sum(v for (s, r, k), v in total.items() if k == "comparison" and (s, r) != (first.scenario, first.run))
    assert after.where(~((F.col("scenario") == first.scenario) & (F.col("run") == first.run))).count() == others


def test_run_folders_are_listed_in_few_tasks(spark, tmp_path):
    runs = spark.range(40).selectExpr("id as run_id", "'burst' as scenario", "cast(id as int) as run", "id as seed", "current_timestamp() as started_at")
    runs.write.parquet(f"{tmp_path}/run_manifest.parquet")
    texts = {c: F.lit("1") for c in COMPARISON_COLUMNS}
    runs.select("run_id").withColumns(texts).write.parquet(f"{tmp_path}/run_comparisons.parquet")
    spark.sparkContext.setJobGroup("few folders", "few folders")
    try:
        assert reports.collect_runs(spark, str(tmp_path), f"{tmp_path}/out").count() == 40
        status = spark.sparkContext.statusTracker()
        stages = [s for job in status.getJobIdsForGroup("few folders") for s in status.getJobInfo(job).stageIds]
        listed = [i.numTasks for s in stages if (i := status.getStageInfo(s)) and i.name.startswith("parquet")]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert listed and max(listed) <= spark.sparkContext.defaultParallelism
