"""Access-log normalisation and the 13 per-(client, window) traffic features.

The feature job is one aggregation: Catalyst pushes the column projection to
the scan, aggregates partially on the map side and shuffles once on the
grouping keys ``(keys..., ip, window)``.  Hot clients (a shared proxy can
send a large share of all rows) are spread over their many windows, so no
single group grows with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.constants import (
    FEATURE_COLUMNS,
    MIN_EVAL_ROWS,
    MIN_ONLINE_ROWS,
    REQUIRED_LOG_COLUMNS,
    RULE_LIMITS,
    WINDOW_SIZE,
)
from loglens.functions.scalars import is_finite, ratio_or_zero, safe_ratio

# Text that stands for a missing cell, so a null still counts as a value.
MISSING = "nan"

# Integer-valued features; the rest are doubles.
COUNT_FEATURES = tuple(
    c
    for c in FEATURE_COLUMNS
    if c not in ("request_rate", "login_ratio", "failed_login_ratio", "error_ratio")
)


def missing_log_columns(columns: Sequence[str]) -> list[str]:
    """Required access-log columns absent from ``columns``, sorted."""
    return sorted(set(REQUIRED_LOG_COLUMNS) - set(columns))


def require_log_columns(df: DataFrame) -> DataFrame:
    """Fail unless ``df`` has time, ip, endpoint and status; else one row per required column.

    The check runs on the schema only, so it costs no Spark job.
    """
    missing = missing_log_columns(df.columns)
    if missing:
        raise ValueError(f"access log is missing required columns: {', '.join(missing)}")
    rows = [(name, True) for name in sorted(REQUIRED_LOG_COLUMNS)]
    return df.sparkSession.createDataFrame(rows, "column_name string, present boolean")


def normalize_logs(
    df: DataFrame, window_size: float = WINDOW_SIZE, keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Typed, normalised access records with ``is_error`` and the window index.

    Rows without a finite time are dropped.  Null ip, method and user agent
    become the text ``nan`` (before case changes), status is lower-cased and
    method upper-cased, a null status code reads 0.  Absent optional columns
    take defaults: method ``GET``, agent ``unknown``, status code 400 for an
    ``error_`` status else 200.
    """
    missing = missing_log_columns(df.columns)
    if missing:
        raise ValueError(f"access log is missing required columns: {', '.join(missing)}")
    cols = set(df.columns)
    status = F.lower(F.col("status").cast("string"))
    if "status_code" in cols:
        code = F.coalesce(F.col("status_code").cast("double").cast("int"), F.lit(0))
    else:
        code = F.when(status.startswith("error_"), F.lit(400)).otherwise(F.lit(200))
    method = (
        F.upper(F.coalesce(F.col("method").cast("string"), F.lit(MISSING)))
        if "method" in cols
        else F.lit("GET")
    )
    agent = (
        F.coalesce(F.col("user_agent").cast("string"), F.lit(MISSING))
        if "user_agent" in cols
        else F.lit("unknown")
    )
    time = F.col("time").cast("double")
    out = (
        df.where(is_finite(time))
        .select(
            *[F.col(k) for k in keys],
            time.alias("time"),
            F.coalesce(F.col("ip").cast("string"), F.lit(MISSING)).alias("ip"),
            F.col("endpoint").cast("string").alias("endpoint"),
            status.alias("status"),
            method.alias("method"),
            agent.alias("user_agent"),
            code.alias("status_code"),
        )
        .withColumn(
            "is_error", (F.col("status_code") >= 400) | F.col("status").startswith("error_")
        )
        .withColumn("window", F.floor(F.col("time") / F.lit(float(window_size))).cast("long"))
    )
    return out


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def window_counts(
    logs: DataFrame, keys: Sequence[str] = ("run_id",), distinct_via_sets: bool = False
) -> DataFrame:
    """The nine count features per ``(keys..., ip, window)`` of normalised logs.

    Exact distinct counts use ``count(DISTINCT ...)``, which Spark plans as an
    expand + two-level aggregate that spills instead of holding per-group
    sets.  Streaming queries reject that form, so they pass
    ``distinct_via_sets=True`` and use ``size(collect_set(...))``.
    """
    if distinct_via_sets:
        distinct_endpoints = F.size(F.collect_set("endpoint"))
        distinct_agents = F.size(F.collect_set("user_agent"))
    else:
        distinct_endpoints = F.count_distinct("endpoint")
        distinct_agents = F.count_distinct("user_agent")
    return logs.groupBy(*keys, "ip", "window").agg(
        F.count(F.lit(1)).alias("requests_per_window"),
        _count_if(F.col("status") == "fail").alias("failed_logins"),
        _count_if(F.col("status") == "success").alias("successful_logins"),
        _count_if(F.col("endpoint") == "/login").alias("login_attempts"),
        _count_if(F.col("status") == "ok").alias("successful_requests"),
        _count_if(F.col("is_error")).alias("error_requests"),
        _count_if(F.col("method") == "POST").alias("post_requests"),
        distinct_endpoints.cast("long").alias("distinct_endpoints"),
        distinct_agents.cast("long").alias("unique_user_agents"),
    )


def ratio_features(
    counts: DataFrame, window_size: float = WINDOW_SIZE, keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Add the four ratio features and order the columns as detectors expect."""
    out = counts.withColumns(
        {
            "request_rate": F.col("requests_per_window") / F.lit(float(window_size)),
            "login_ratio": ratio_or_zero("login_attempts", "requests_per_window"),
            "failed_login_ratio": ratio_or_zero("failed_logins", "login_attempts"),
            "error_ratio": ratio_or_zero("error_requests", "requests_per_window"),
        }
    )
    return out.select(*keys, "ip", "window", *FEATURE_COLUMNS)


def window_features(
    df: DataFrame,
    window_size: float = WINDOW_SIZE,
    keys: Sequence[str] = ("run_id",),
    normalized: bool = False,
) -> DataFrame:
    """Per ``(keys..., ip, window)`` the 13 traffic features of an access log.

    ``df`` is a raw access log (normalised here) or, with ``normalized=True``,
    the output of :func:`normalize_logs`.
    """
    logs = df if normalized else normalize_logs(df, window_size, keys)
    return ratio_features(window_counts(logs, keys), window_size, keys)


def feature_vector(features: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """The ordered 13-double vector per (client, window)."""
    return features.select(
        *keys,
        "ip",
        "window",
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
    )


def rule_score_column(limits: dict | None = None) -> F.Column:
    """Largest of each feature divided by its limit (a non-positive limit contributes 0)."""
    limits = {**RULE_LIMITS, **(limits or {})}
    return F.greatest(*[safe_ratio(name, limit) for name, limit in limits.items()])


def rule_scores(
    features: DataFrame, keys: Sequence[str] = ("run_id",), limits: dict | None = None
) -> DataFrame:
    """Threshold-rule score and prediction (score >= 1) per (client, window)."""
    score = rule_score_column(limits)
    return features.select(
        *keys,
        "ip",
        "window",
        score.alias("score"),
        (score >= 1.0).cast("int").alias("y_pred"),
    )


def eligible_runs(features: DataFrame, keys: Sequence[str] = ("run_id",)) -> DataFrame:
    """Feature rows per run and whether the run may be evaluated offline / refitted online."""
    counts = features.groupBy(*keys).agg(F.count(F.lit(1)).alias("feature_rows"))
    return counts.select(
        *keys,
        "feature_rows",
        (F.col("feature_rows") >= MIN_EVAL_ROWS).alias("offline"),
        (F.col("feature_rows") >= MIN_ONLINE_ROWS).alias("online"),
    )
