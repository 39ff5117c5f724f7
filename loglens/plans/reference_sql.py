"""DuckDB reference SQL for the jobs, used as independent checks of their results.

Each constant states what one job returns over the project tables registered
as views under their own names.  Later constants reuse earlier ones as CTEs.
"""

NORMALIZE_LOGS_SQL = """
-- Normalised access records: finite times only, null text as 'nan', status lower, method upper.
SELECT run_id,
       time,
       coalesce(ip, 'nan') AS ip,
       endpoint,
       lower(status) AS status,
       upper(coalesce(method, 'nan')) AS method,
       coalesce(user_agent, 'nan') AS user_agent,
       CAST(coalesce(status_code, 0) AS INTEGER) AS status_code,
       (coalesce(status_code, 0) >= 400 OR starts_with(lower(status), 'error_')) AS is_error,
       CAST(floor(time / 10) AS BIGINT) AS "window"
FROM access_log
WHERE time IS NOT NULL AND isfinite(time)
"""

WINDOW_FEATURES_SQL = """
-- The 13 traffic features per (run, client, 10-second window).
WITH logs AS (
  SELECT run_id,
         coalesce(ip, 'nan') AS ip,
         endpoint,
         lower(status) AS status,
         upper(coalesce(method, 'nan')) AS method,
         coalesce(user_agent, 'nan') AS user_agent,
         (coalesce(status_code, 0) >= 400 OR starts_with(lower(status), 'error_')) AS is_error,
         CAST(floor(time / 10) AS BIGINT) AS w
  FROM access_log
  WHERE time IS NOT NULL AND isfinite(time)
), counts AS (
  SELECT run_id, ip, w,
         CAST(count(*) AS BIGINT) AS requests_per_window,
         CAST(sum(CASE WHEN status = 'fail' THEN 1 ELSE 0 END) AS BIGINT) AS failed_logins,
         CAST(sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS BIGINT) AS successful_logins,
         CAST(sum(CASE WHEN endpoint = '/login' THEN 1 ELSE 0 END) AS BIGINT) AS login_attempts,
         CAST(sum(CASE WHEN status = 'ok' THEN 1 ELSE 0 END) AS BIGINT) AS successful_requests,
         CAST(sum(CASE WHEN is_error THEN 1 ELSE 0 END) AS BIGINT) AS error_requests,
         CAST(sum(CASE WHEN method = 'POST' THEN 1 ELSE 0 END) AS BIGINT) AS post_requests,
         CAST(count(DISTINCT endpoint) AS BIGINT) AS distinct_endpoints,
         CAST(count(DISTINCT user_agent) AS BIGINT) AS unique_user_agents
  FROM logs
  GROUP BY run_id, ip, w
)
SELECT run_id, ip, w AS "window",
       requests_per_window,
       requests_per_window / 10.0 AS request_rate,
       failed_logins,
       successful_logins,
       login_attempts,
       CAST(login_attempts AS DOUBLE) / requests_per_window AS login_ratio,
       CASE WHEN login_attempts = 0 THEN 0.0 ELSE CAST(failed_logins AS DOUBLE) / login_attempts END AS failed_login_ratio,
       successful_requests,
       error_requests,
       CAST(error_requests AS DOUBLE) / requests_per_window AS error_ratio,
       post_requests,
       distinct_endpoints,
       unique_user_agents
FROM counts
"""

LABEL_TARGETS_SQL = """
-- Distinct labelled windows and (client, window) pairs per run.
SELECT DISTINCT run_id,
       label,
       CAST(floor(time / 10) AS BIGINT) AS "window",
       CASE WHEN client_ip = '' THEN NULL ELSE client_ip END AS client_ip
FROM traffic_labels
WHERE label IN ('normal', 'attack') AND time IS NOT NULL AND isfinite(time)
"""

LABELLED_FEATURES_SQL = f"""
WITH features AS ({WINDOW_FEATURES_SQL}),
targets AS ({LABEL_TARGETS_SQL}),
pairs AS (SELECT DISTINCT run_id, client_ip AS ip, "window" FROM targets
          WHERE label = 'attack' AND client_ip IS NOT NULL),
aw AS (SELECT DISTINCT run_id, "window" FROM targets WHERE label = 'attack'),
flagged AS (
  SELECT f.*,
         CASE WHEN p.ip IS NULL THEN 0 ELSE 1 END AS pair_hit,
         CASE WHEN a."window" IS NULL THEN 0 ELSE 1 END AS window_hit
  FROM features f
  LEFT JOIN pairs p ON p.run_id = f.run_id AND p.ip = f.ip AND p."window" = f."window"
  LEFT JOIN aw a ON a.run_id = f.run_id AND a."window" = f."window"
),
runs AS (
  SELECT run_id,
         CASE WHEN max(pair_hit) = 1 THEN 'traffic_ground_truth_ip_window'
              WHEN run_id IN (SELECT run_id FROM pairs) THEN 'traffic_ground_truth_window_fallback'
              WHEN run_id IN (SELECT run_id FROM aw) THEN 'traffic_ground_truth'
              ELSE 'failed_login_proxy' END AS label_source
  FROM flagged GROUP BY run_id
)
SELECT f.run_id, f.ip, f."window", f.requests_per_window, f.request_rate, f.failed_logins,
       f.successful_logins, f.login_attempts, f.login_ratio, f.failed_login_ratio,
       f.successful_requests, f.error_requests, f.error_ratio, f.post_requests,
       f.distinct_endpoints, f.unique_user_agents,
       CAST(CASE r.label_source
              WHEN 'traffic_ground_truth_ip_window' THEN f.pair_hit
              WHEN 'failed_login_proxy' THEN CASE WHEN f.failed_logins > 0 THEN 1 ELSE 0 END
              ELSE f.window_hit END AS INTEGER) AS y_true,
       r.label_source
FROM flagged f JOIN runs r USING (run_id)
"""

WARMUP_BASELINE_SQL = f"""
WITH features AS ({WINDOW_FEATURES_SQL}),
targets AS ({LABEL_TARGETS_SQL}),
first_attack AS (SELECT run_id, min("window") AS first_w FROM targets WHERE label = 'attack' GROUP BY run_id),
normal_w AS (SELECT DISTINCT run_id, "window" FROM targets WHERE label = 'normal')
SELECT f.* FROM features f
JOIN first_attack fa ON fa.run_id = f.run_id
WHERE f."window" < fa.first_w
  AND EXISTS (SELECT 1 FROM normal_w n WHERE n.run_id = f.run_id AND n."window" = f."window")
"""

TRAINING_FRAME_SQL = f"""
WITH labelled AS ({LABELLED_FEATURES_SQL}),
warm AS ({WARMUP_BASELINE_SQL}),
marked AS (
  SELECT l.*, (w.ip IS NOT NULL) AS is_warm
  FROM labelled l LEFT JOIN warm w ON w.run_id = l.run_id AND w.ip = l.ip AND w."window" = l."window"
),
runs AS (
  SELECT run_id, count(*) AS n,
         sum(CASE WHEN is_warm THEN 1 ELSE 0 END) AS n_warm,
         sum(CASE WHEN y_true = 0 THEN 1 ELSE 0 END) AS n_normal,
         run_id IN (SELECT run_id FROM ({LABEL_TARGETS_SQL}) t WHERE label = 'attack') AS has_attack
  FROM marked GROUP BY run_id HAVING count(*) >= 3
),
choice AS (
  SELECT run_id,
         CASE WHEN has_attack AND n_warm >= 3 THEN 'warm'
              WHEN has_attack AND n_normal >= 3 THEN 'normal' ELSE 'all' END AS c,
         CASE WHEN has_attack AND n_warm >= 3 THEN n_warm
              WHEN has_attack AND n_normal >= 3 THEN n_normal ELSE n END AS train_samples
  FROM runs
)
SELECT m.run_id, m.ip, m."window", m.y_true,
       CASE c.c WHEN 'warm' THEN m.is_warm WHEN 'normal' THEN m.y_true = 0 ELSE TRUE END AS is_train,
       CASE WHEN c.c = 'all' THEN 'in_sample_unsupervised' ELSE 'warmup_normal_baseline' END AS evaluation_mode,
       CAST(c.train_samples AS BIGINT) AS train_samples
FROM marked m JOIN choice c USING (run_id)
"""

RULE_SCORES_SQL = f"""
WITH features AS ({WINDOW_FEATURES_SQL})
SELECT run_id, ip, "window",
       greatest(requests_per_window / 8.0, failed_logins / 3.0, failed_login_ratio / 0.5, error_requests / 3.0) AS score,
       CAST(CASE WHEN greatest(requests_per_window / 8.0, failed_logins / 3.0, failed_login_ratio / 0.5,
                               error_requests / 3.0) >= 1 THEN 1 ELSE 0 END AS INTEGER) AS y_pred
FROM features
"""

RULE_SCORED_ROWS_SQL = f"""
WITH labelled AS ({LABELLED_FEATURES_SQL}),
big AS (SELECT run_id FROM labelled GROUP BY run_id HAVING count(*) >= 3),
scores AS ({RULE_SCORES_SQL})
SELECT l.run_id, 'rule_based_baseline' AS model, l.y_true, s.score, s.y_pred, l.label_source
FROM labelled l
JOIN big USING (run_id)
JOIN scores s ON s.run_id = l.run_id AND s.ip = l.ip AND s."window" = l."window"
"""

CONFUSION_COUNTS_SQL = f"""
WITH scored AS ({RULE_SCORED_ROWS_SQL})
SELECT run_id, model,
       CAST(sum(CASE WHEN y_true = 0 AND y_pred = 0 THEN 1 ELSE 0 END) AS BIGINT) AS true_negatives,
       CAST(sum(CASE WHEN y_true = 0 AND y_pred = 1 THEN 1 ELSE 0 END) AS BIGINT) AS false_positives,
       CAST(sum(CASE WHEN y_true = 1 AND y_pred = 0 THEN 1 ELSE 0 END) AS BIGINT) AS false_negatives,
       CAST(sum(CASE WHEN y_true = 1 AND y_pred = 1 THEN 1 ELSE 0 END) AS BIGINT) AS true_positives
FROM scored GROUP BY run_id, model
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT run_id, model,
       CASE WHEN true_positives + false_positives = 0 THEN 0.0
            ELSE true_positives / (true_positives + false_positives) END AS precision,
       CASE WHEN true_positives + false_negatives = 0 THEN 0.0
            ELSE true_positives / (true_positives + false_negatives) END AS recall,
       CASE WHEN 2 * true_positives + false_positives + false_negatives = 0 THEN 0.0
            ELSE 2.0 * true_positives / (2 * true_positives + false_positives + false_negatives) END AS f1,
       (true_positives + true_negatives) / (true_positives + true_negatives + false_positives + false_negatives) AS accuracy
FROM c
"""

THRESHOLD_SWEEP_SQL = f"""
WITH scored AS ({RULE_SCORED_ROWS_SQL}),
thresholds AS (SELECT DISTINCT run_id, model, score AS threshold FROM scored),
totals AS (SELECT run_id, model, CAST(sum(y_true) AS BIGINT) AS positives,
                  CAST(sum(1 - y_true) AS BIGINT) AS negatives FROM scored GROUP BY run_id, model)
SELECT t.run_id, t.model, t.threshold,
       CAST((SELECT count(*) FROM scored s WHERE s.run_id = t.run_id AND s.score >= t.threshold AND s.y_true = 1) AS BIGINT) AS tp,
       CAST((SELECT count(*) FROM scored s WHERE s.run_id = t.run_id AND s.score >= t.threshold AND s.y_true = 0) AS BIGINT) AS fp,
       o.positives, o.negatives
FROM thresholds t JOIN totals o USING (run_id, model)
"""

CURVE_AREAS_SQL = f"""
WITH scored AS ({RULE_SCORED_ROWS_SQL}),
pairs AS (
  SELECT a.run_id,
         avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM scored a JOIN scored b ON a.run_id = b.run_id AND a.y_true = 1 AND b.y_true = 0
  GROUP BY a.run_id
),
sweep AS ({THRESHOLD_SWEEP_SQL}),
pts AS (
  SELECT run_id, threshold, tp * 1.0 / positives AS r, tp * 1.0 / (tp + fp) AS p,
         lag(tp * 1.0 / positives, 1, 0.0) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS r_prev,
         lag(tp * 1.0 / (tp + fp), 1, 1.0) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS p_prev
  FROM sweep WHERE positives > 0 AND negatives > 0
),
pr AS (SELECT run_id, sum((r - r_prev) * (p + p_prev) / 2) AS pr_auc FROM pts GROUP BY run_id),
runs AS (SELECT DISTINCT run_id, model FROM scored)
SELECT runs.run_id, runs.model, pairs.auc AS roc_auc, pr.pr_auc
FROM runs LEFT JOIN pairs USING (run_id) LEFT JOIN pr USING (run_id)
"""

BEST_F1_THRESHOLD_SQL = f"""
WITH sweep AS ({THRESHOLD_SWEEP_SQL}),
m AS (
  SELECT *, tp * 1.0 / (tp + fp) AS pr, CASE WHEN positives = 0 THEN 0.0 ELSE tp * 1.0 / positives END AS rc
  FROM sweep
),
f AS (SELECT *, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1 FROM m),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id, model ORDER BY f1 DESC, threshold ASC) AS rn FROM f)
SELECT run_id, model,
       CASE WHEN positives > 0 AND negatives > 0 THEN threshold END AS best_threshold,
       CASE WHEN positives > 0 AND negatives > 0 THEN pr END AS best_precision,
       CASE WHEN positives > 0 AND negatives > 0 THEN rc END AS best_recall,
       CASE WHEN positives > 0 AND negatives > 0 THEN f1 END AS best_f1,
       CASE WHEN positives > 0 AND negatives > 0 THEN negatives - fp END AS best_true_negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN fp END AS best_false_positives,
       CASE WHEN positives > 0 AND negatives > 0 THEN positives - tp END AS best_false_negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN tp END AS best_true_positives
FROM ranked WHERE rn = 1
"""

FEATURE_DRIFT_SQL = f"""
WITH tf AS ({TRAINING_FRAME_SQL}),
f AS ({WINDOW_FEATURES_SQL}),
rows AS (
  SELECT tf.run_id, tf.is_train, u.feature, u.x
  FROM tf JOIN f ON f.run_id = tf.run_id AND f.ip = tf.ip AND f."window" = tf."window"
  CROSS JOIN LATERAL (VALUES
    ('requests_per_window', CAST(f.requests_per_window AS DOUBLE)), ('request_rate', f.request_rate),
    ('failed_logins', CAST(f.failed_logins AS DOUBLE)), ('successful_logins', CAST(f.successful_logins AS DOUBLE)),
    ('login_attempts', CAST(f.login_attempts AS DOUBLE)), ('login_ratio', f.login_ratio),
    ('failed_login_ratio', f.failed_login_ratio), ('successful_requests', CAST(f.successful_requests AS DOUBLE)),
    ('error_requests', CAST(f.error_requests AS DOUBLE)), ('error_ratio', f.error_ratio),
    ('post_requests', CAST(f.post_requests AS DOUBLE)), ('distinct_endpoints', CAST(f.distinct_endpoints AS DOUBLE)),
    ('unique_user_agents', CAST(f.unique_user_agents AS DOUBLE))
  ) AS u(feature, x)
),
agg AS (
  SELECT run_id, feature,
         avg(x) FILTER (WHERE is_train) AS baseline_mean,
         avg(x) AS current_mean,
         CASE WHEN min(x) FILTER (WHERE is_train) = max(x) FILTER (WHERE is_train) THEN 0.0
              ELSE stddev_pop(x) FILTER (WHERE is_train) END AS baseline_std
  FROM rows GROUP BY run_id, feature
)
SELECT run_id, feature, baseline_mean, current_mean, baseline_std,
       CASE WHEN baseline_std = 0 THEN abs(current_mean - baseline_mean)
            ELSE abs(current_mean - baseline_mean) / baseline_std END AS score
FROM agg
"""


def _number(col: str) -> str:
    """DuckDB: trimmed text read as a finite decimal / scientific number, else NULL."""
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"CASE WHEN regexp_full_match(trim(CAST({col} AS VARCHAR)), '{pattern}') "
        f"THEN CAST(trim(CAST({col} AS VARCHAR)) AS DOUBLE) END"
    )


_RATES = ["precision", "recall", "f1", "accuracy", "roc_auc", "pr_auc", "best_threshold", "best_precision", "best_recall", "best_f1"]
_COUNTS = [
    "true_negatives", "false_positives", "false_negatives", "true_positives",
    "best_true_negatives", "best_false_positives", "best_false_negatives", "best_true_positives", "train_samples",
]
_COMPARISON = [
    "model", "precision", "recall", "f1", "accuracy", "true_negatives", "false_positives", "false_negatives",
    "true_positives", "roc_auc", "pr_auc", "best_threshold", "best_precision", "best_recall", "best_f1",
    "best_true_negatives", "best_false_positives", "best_false_negatives", "best_true_positives",
    "label_source", "evaluation_mode", "train_samples",
]


def _typed_column(c: str) -> str:
    if c in _RATES:
        return f"{_number('c.' + c)} AS {c}"
    if c in _COUNTS:
        return f"CAST(trunc({_number('c.' + c)}) AS BIGINT) AS {c}"
    return f"c.{c}"


COLLECT_RUNS_SQL = f"""
SELECT m.scenario, m.run, m.seed, {", ".join(_typed_column(c) for c in _COMPARISON)}
FROM run_comparisons c JOIN run_manifest m USING (run_id)
"""

LOAD_RUNS_SQL = f"""
SELECT scenario, run, seed, model, precision, recall, f1, accuracy, roc_auc, pr_auc, best_f1,
       coalesce(true_negatives, 0) AS true_negatives, coalesce(false_positives, 0) AS false_positives,
       coalesce(false_negatives, 0) AS false_negatives, coalesce(true_positives, 0) AS true_positives
FROM ({COLLECT_RUNS_SQL}) WHERE model IN ('isolation_forest', 'lof', 'ocsvm')
"""

SCENARIO_STATS_SQL = f"""
SELECT scenario, model, count(*) AS runs,
       avg(f1) AS mean_f1, CASE WHEN count(f1) = 1 THEN 0.0 ELSE stddev_samp(f1) END AS std_f1,
       avg(best_f1) AS mean_best_f1, CASE WHEN count(best_f1) = 1 THEN 0.0 ELSE stddev_samp(best_f1) END AS std_best_f1,
       avg(roc_auc) AS mean_roc_auc, CASE WHEN count(roc_auc) = 1 THEN 0.0 ELSE stddev_samp(roc_auc) END AS std_roc_auc,
       avg(pr_auc) AS mean_pr_auc, CASE WHEN count(pr_auc) = 1 THEN 0.0 ELSE stddev_samp(pr_auc) END AS std_pr_auc
FROM ({LOAD_RUNS_SQL}) GROUP BY scenario, model
"""

OVERALL_RANKING_SQL = f"""
WITH s AS (
  SELECT model, count(*) AS runs,
         avg(f1) AS mean_f1, stddev_samp(f1) AS std_f1, avg(best_f1) AS mean_best_f1, stddev_samp(best_f1) AS std_best_f1,
         avg(roc_auc) AS mean_roc_auc, stddev_samp(roc_auc) AS std_roc_auc,
         avg(pr_auc) AS mean_pr_auc, stddev_samp(pr_auc) AS std_pr_auc
  FROM ({LOAD_RUNS_SQL}) GROUP BY model
)
SELECT CAST(row_number() OVER (ORDER BY mean_f1 DESC NULLS LAST, model) AS INTEGER) AS rank, * FROM s
"""

CONFUSION_SUMMARY_SQL = f"""
SELECT scenario, model, avg(true_negatives) AS mean_tn, avg(false_positives) AS mean_fp,
       avg(false_negatives) AS mean_fn, avg(true_positives) AS mean_tp
FROM ({LOAD_RUNS_SQL}) GROUP BY scenario, model
"""

TUNING_GAIN_SQL = f"""
WITH r AS (
  SELECT run, model, coalesce(f1, 0.0) AS f1, coalesce(best_f1, f1, 0.0) AS best_f1,
         coalesce(false_positives, 0) AS fp, coalesce(best_false_positives, false_positives, 0) AS bfp
  FROM ({COLLECT_RUNS_SQL})
)
SELECT run, model, round_even(f1, 4) AS f1, round_even(best_f1, 4) AS best_f1,
       round_even(CASE WHEN f1 = 0 THEN 0.0 ELSE 100.0 * (best_f1 - f1) / abs(f1) END, 2) AS f1_improvement_pct,
       fp AS false_positives, bfp AS best_false_positives,
       round_even(100.0 * (fp - bfp) / greatest(fp, 1), 2) AS fp_reduction_pct
FROM r
"""

BATCH_OVERVIEW_SQL = f"""
WITH r AS ({COLLECT_RUNS_SQL}),
per AS (SELECT scenario, count(DISTINCT run) AS n FROM r GROUP BY scenario),
modal AS (SELECT n FROM per GROUP BY n ORDER BY count(*) DESC, n LIMIT 1)
SELECT (SELECT count(DISTINCT scenario) FROM r) AS scenario_count,
       (SELECT count(*) FROM (SELECT DISTINCT scenario, run FROM r)) AS total_runs,
       (SELECT n FROM modal) AS runs_per_scenario,
       (SELECT count(*) FROM r) AS model_evaluations
"""

READ_ALERTS_SQL = """
SELECT id, ip, time_window, requests_per_window, failed_logins, coalesce(model_name, 'unknown') AS model_name, created_at
FROM anomaly_alerts
"""

ALERT_TOTALS_SQL = "SELECT count(*) AS alerts, count(DISTINCT ip) AS distinct_ips FROM anomaly_alerts"

ALERTS_PER_IP_SQL = "SELECT ip, count(*) AS alerts FROM anomaly_alerts GROUP BY ip"

ALERTS_PER_WINDOW_SQL = """
SELECT time_window, time_window - (SELECT min(time_window) FROM anomaly_alerts) AS "offset",
       'W+' || CAST(time_window - (SELECT min(time_window) FROM anomaly_alerts) AS VARCHAR) AS label,
       count(*) AS alerts
FROM anomaly_alerts GROUP BY time_window
"""

ALERTS_PER_MODEL_SQL = f"SELECT model_name, count(*) AS alerts FROM ({READ_ALERTS_SQL}) GROUP BY model_name"

ALERT_FEATURE_SPACE_SQL = f"""
SELECT requests_per_window, failed_logins, model_name, count(*) AS alerts
FROM ({READ_ALERTS_SQL}) GROUP BY requests_per_window, failed_logins, model_name
"""

ATTACK_INTENSITY_SQL = """
SELECT 'requests_per_window' AS measure, count(*) AS count, avg(requests_per_window) AS mean,
       stddev_samp(requests_per_window) AS std, CAST(min(requests_per_window) AS DOUBLE) AS min,
       quantile_cont(requests_per_window, 0.25) AS p25, quantile_cont(requests_per_window, 0.5) AS p50,
       quantile_cont(requests_per_window, 0.75) AS p75, CAST(max(requests_per_window) AS DOUBLE) AS max
FROM anomaly_alerts
UNION ALL
SELECT 'failed_logins', count(*), avg(failed_logins), stddev_samp(failed_logins), min(failed_logins),
       quantile_cont(failed_logins, 0.25), quantile_cont(failed_logins, 0.5),
       quantile_cont(failed_logins, 0.75), max(failed_logins)
FROM anomaly_alerts
"""

DEDUPE_ALERTS_SQL = f"""
SELECT id, ip, time_window, requests_per_window, failed_logins, model_name, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ip, time_window ORDER BY created_at, id) AS rn
  FROM ({READ_ALERTS_SQL})
) WHERE rn = 1
"""

REQUESTS_TO_ACCESS_LOG_SQL = """
SELECT run_id, time,
       CASE WHEN x_forwarded_for IS NOT NULL AND x_forwarded_for <> ''
            THEN trim(split_part(x_forwarded_for, ',', 1)) ELSE remote_addr END AS ip,
       path AS endpoint,
       coalesce(access_status, CASE WHEN status_code < 400 THEN 'ok' ELSE 'error_' || CAST(status_code AS VARCHAR) END) AS status,
       status_code, method, coalesce(user_agent, 'unknown') AS user_agent
FROM raw_requests
"""
