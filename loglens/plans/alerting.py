"""Jobs over the alert table of the live detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import alerts as al
from loglens.operators import reports as rp
from loglens.plans.reports import all_runs_of
from loglens.session import work_path
from loglens.sources import alerts as src
from loglens.sources.tables import read_table, write_table, written


def alerts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.read_alerts(read_table(spark, data_dir, "anomaly_alerts"))


def read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table with a model name on every row."""
    return alerts_of(spark, data_dir)


def alert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert count and distinct clients."""
    return al.alert_totals(alerts_of(spark, data_dir))


def alerts_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per client, most alerted first."""
    return al.alerts_per_ip(alerts_of(spark, data_dir))


def alerts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert timeline per window."""
    return al.alerts_per_window(alerts_of(spark, data_dir))


def alerts_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per detector."""
    return al.alerts_per_model(alerts_of(spark, data_dir))


def estimated_alerts_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per model, estimated from the latest comparison when alerts cover under two models."""
    rows = all_runs_of(spark, data_dir, keep_run_id=True)
    latest = rows.join(rp.latest_run(rows).select("run_id"), "run_id", "left_semi")
    return al.estimated_alerts_per_model(alerts_of(spark, data_dir), latest)


def alert_feature_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per (requests, failed logins, model) point."""
    return al.alert_feature_space(alerts_of(spark, data_dir))


def attack_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of alerted requests and failed logins."""
    return al.attack_intensity(alerts_of(spark, data_dir))


def dedupe_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First alert per (client, window), written as the deduplicated table."""
    first = al.dedupe_alerts(alerts_of(spark, data_dir))
    return written(spark, first, out_dir or work_path(spark, "dedupe_alerts"))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts grouped into incidents per client."""
    return al.alert_incidents(read_table(spark, data_dir, "anomaly_alerts"))


def alert_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Headline alert row; writes the per-ip, per-window, per-model and intensity tables."""
    out = out_dir or work_path(spark, "alert_report")
    alerts = alerts_of(spark, data_dir)
    for name, df in {
        "alerts_per_ip": al.alerts_per_ip(alerts),
        "alerts_per_window": al.alerts_per_window(alerts),
        "alerts_per_model": al.alerts_per_model(alerts),
        "attack_intensity": al.attack_intensity(alerts),
    }.items():
        write_table(df, f"{out}/{name}")
    return al.alert_headline(alerts)
