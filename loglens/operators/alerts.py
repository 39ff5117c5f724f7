"""Alert analytics over the alert table.

All are grouped aggregates with map-side combining.  Exact quartiles use
Spark's ``percentile``, whose buffer is a value -> frequency map: alert
counts are small integers, so it stays small however many alerts there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.constants import HISTORY_WINDOWS


def alert_totals(alerts: DataFrame) -> DataFrame:
    """Alert rows and distinct ips (one row)."""
    return alerts.agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        F.count_distinct("ip").cast("long").alias("distinct_ips"),
    )


def alerts_per_ip(alerts: DataFrame) -> DataFrame:
    """Alerts per ip, most alerted first (ties by ip)."""
    return (
        alerts.groupBy("ip")
        .agg(F.count(F.lit(1)).cast("long").alias("alerts"))
        .orderBy(F.col("alerts").desc(), F.col("ip").asc_nulls_last())
    )


def alerts_per_window(alerts: DataFrame) -> DataFrame:
    """Alert timeline: count per window with its offset from the first alerted window."""
    counts = alerts.groupBy("time_window").agg(F.count(F.lit(1)).cast("long").alias("alerts"))
    # The first window comes from the (much smaller) per-window counts.
    first = counts.agg(F.min("time_window").alias("_first"))
    offset = (F.col("time_window") - F.col("_first")).cast("long")
    return (
        counts.crossJoin(first)
        .select(
            "time_window",
            offset.alias("offset"),
            F.concat(F.lit("W+"), offset.cast("string")).alias("label"),
            "alerts",
        )
        .orderBy("time_window")
    )


def alerts_per_model(alerts: DataFrame) -> DataFrame:
    """Alert count per detector name."""
    return alerts.groupBy("model_name").agg(F.count(F.lit(1)).cast("long").alias("alerts"))


def estimated_alerts_per_model(alerts: DataFrame, latest_rows: DataFrame) -> DataFrame:
    """Real alert counts per model when they cover two or more models, else an estimate.

    The estimate is tuned TP + FP of each model in the latest archived
    comparison (null counts as 0).  Both branches are planned; a one-row
    flag keeps exactly one of them.
    """
    real = alerts_per_model(alerts).withColumn("source", F.lit("alerts"))
    n_models = real.agg(F.count(F.lit(1)).alias("_n"))
    estimate = latest_rows.select(
        F.col("model").alias("model_name"),
        (
            F.coalesce(F.col("best_true_positives"), F.lit(0))
            + F.coalesce(F.col("best_false_positives"), F.lit(0))
        ).cast("long").alias("alerts"),
        F.lit("comparison").alias("source"),
    )
    both = real.unionByName(estimate).crossJoin(n_models)
    keep = F.when(F.col("_n") >= 2, F.col("source") == "alerts").otherwise(F.col("source") == "comparison")
    return both.where(keep).select("model_name", "alerts", "source")


def alert_feature_space(alerts: DataFrame) -> DataFrame:
    """Alerts per (requests, failed logins, model) point."""
    return alerts.groupBy("requests_per_window", "failed_logins", "model_name").agg(
        F.count(F.lit(1)).cast("long").alias("alerts")
    )


def attack_intensity(alerts: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear) and max of requests and failed logins."""
    stats = []
    for m in ("requests_per_window", "failed_logins"):
        x = F.col(m).cast("double")
        stats.append(
            F.struct(
                F.lit(m).alias("measure"),
                F.count(x).cast("long").alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                F.percentile(x, F.lit(0.25)).alias("p25"),
                F.percentile(x, F.lit(0.5)).alias("p50"),
                F.percentile(x, F.lit(0.75)).alias("p75"),
                F.max(x).alias("max"),
            )
        )
    return alerts.agg(F.array(*stats).alias("_s")).select(F.inline("_s"))


def dedupe_alerts(alerts: DataFrame) -> DataFrame:
    """One alert per (ip, time_window): the earliest ``created_at``, ties by smallest id.

    An aggregate (``min_by``) rather than a window, so each key needs only a
    running minimum, not all of its rows at once.
    """
    cols = [c for c in alerts.columns]
    first = alerts.groupBy("ip", "time_window").agg(
        F.min_by(F.struct(*cols), F.struct("created_at", "id")).alias("_a")
    )
    return first.select(*[F.col(f"_a.{c}").alias(c) for c in cols])


def alert_incidents(alerts: DataFrame, gap: int = HISTORY_WINDOWS) -> DataFrame:
    """Alerts of one client grouped into incidents: a new one starts more than ``gap`` windows after the last alert.

    Counts come from the first alert of each (client, window), so alerts that a
    restarted detector repeated add nothing to them.
    """
    per_window = alerts.groupBy("ip", "time_window").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min_by(F.struct("requests_per_window", "failed_logins"), F.struct("created_at", "id")).alias("first"),
        F.collect_set(F.coalesce("model_name", F.lit("unknown"))).alias("models"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    order = Window.partitionBy("ip").orderBy("time_window")
    starts = F.coalesce(F.col("time_window") - F.lag("time_window").over(order) > gap, F.lit(True))
    marked = per_window.withColumn("_start", F.when(starts, F.col("time_window")))
    incident = F.max("_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        marked.withColumn("first_window", incident)
        .groupBy("ip", "first_window")
        .agg(
            F.max("time_window").alias("last_window"),
            F.count(F.lit(1)).alias("windows"),
            F.sum("alerts").alias("alerts"),
            F.sum("first.requests_per_window").alias("requests"),
            F.sum("first.failed_logins").alias("failed_logins"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("models")))).alias("models"),
            F.min("first_at").alias("first_alert_at"),
            F.max("last_at").alias("last_alert_at"),
        )
    )


def alert_headline(alerts: DataFrame) -> DataFrame:
    """One row: totals, the most alerted ip, first / last window and model count."""
    totals = alerts.agg(
        F.count(F.lit(1)).cast("long").alias("alerts"),
        F.count_distinct("ip").cast("long").alias("distinct_ips"),
        F.min("time_window").alias("first_window"),
        F.max("time_window").alias("last_window"),
        F.count_distinct("model_name").cast("long").alias("models"),
    )
    top = (
        alerts.groupBy("ip")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.min_by(F.struct("ip", "n"), F.struct(-F.col("n"), F.col("ip"))).alias("t"))
    )
    return totals.crossJoin(top).select(
        "alerts",
        "distinct_ips",
        F.col("t.ip").alias("top_ip"),
        F.col("t.n").cast("long").alias("top_ip_alerts"),
        "first_window",
        "last_window",
        "models",
    )
