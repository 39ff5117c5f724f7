"""The alert table: reading it, and the rows that live detection adds to it.

An alert's id is derived from its durable key, the run, model, client and
window, so re-sending the same alert yields the same id and readers can drop
repeats; ``created_at`` is the write time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def read_alerts(alerts: DataFrame) -> DataFrame:
    """All alert rows with ``model_name`` defaulted to ``unknown``; repeats stay."""
    return alerts.select(
        F.col("id").cast("long"),
        "ip",
        F.col("time_window").cast("long"),
        F.col("requests_per_window").cast("int"),
        F.col("failed_logins").cast("int"),
        F.coalesce(F.col("model_name"), F.lit("unknown")).alias("model_name"),
        "created_at",
    )


def alert_rows(anomalies: DataFrame) -> DataFrame:
    """Alert-table rows for detected anomalies (run_id, ip, window, counts and model), tagged with their run."""
    staged = anomalies.select(
        "run_id",
        "ip",
        F.col("window").cast("long").alias("time_window"),
        F.col("requests_per_window").cast("int"),
        F.col("failed_logins").cast("int"),
        F.col("model").alias("model_name"),
    )
    return staged.withColumns({"id": F.xxhash64("run_id", "model_name", "ip", "time_window"), "created_at": F.current_timestamp()})
