"""Session helpers: tuned defaults and the shared work folder.

Jobs that write intermediate tables (to cut lineage, or as their output)
write below the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by all executors; it is never replaced by a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on.  AQE re-plans joins from measured sizes
# (small per-run parameter tables become broadcasts only when they really are
# small) and splits skewed partitions; UTC keeps epoch arithmetic exact.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Long texts pass through Python in small batches, so that workers need little memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def use_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches small enough for long texts; worker processes never give memory back."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(key, RECOMMENDED_CONF[key])


def list_many_folders_per_task(spark: SparkSession) -> None:
    """Find the files of a table with many partition folders in as many tasks as run at once, not in one per folder."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder: the one ``spark.checkpoint.dir`` names.

    Where a session names none, a folder in its warehouse is used and set as
    the checkpoint folder.  All executors see the warehouse, which does not
    hold for a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the shared work folder, unique to this call."""
    return "/".join([checkpoint_root(spark), "loglens", *parts, uuid.uuid4().hex])


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds several later joins (so it is not
    recomputed for each) and where a lost executor should not force a
    recomputation from the raw logs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
