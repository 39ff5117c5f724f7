"""Names and defaults shared by every job."""

# The 13 per-window traffic features, in the order detectors consume them.
FEATURE_COLUMNS = (
    "requests_per_window",
    "request_rate",
    "failed_logins",
    "successful_logins",
    "login_attempts",
    "login_ratio",
    "failed_login_ratio",
    "successful_requests",
    "error_requests",
    "error_ratio",
    "post_requests",
    "distinct_endpoints",
    "unique_user_agents",
)

# Columns an access log must carry before any feature work.
REQUIRED_LOG_COLUMNS = ("time", "ip", "endpoint", "status")

# Tumbling window length in seconds.
WINDOW_SIZE = 10

# Expected share of anomalous training rows; also the one-class SVM's nu.
CONTAMINATION = 0.3

# Fewest feature rows a run needs for offline evaluation / an online refit.
MIN_EVAL_ROWS = 3
MIN_ONLINE_ROWS = 2

# Threshold-rule limits: requests, failed logins, failed-login ratio, errors.
RULE_LIMITS = {
    "requests_per_window": 8.0,
    "failed_logins": 3.0,
    "failed_login_ratio": 0.5,
    "error_requests": 3.0,
}

# Detector names.  The first three are the "main" models of every report.
MAIN_MODELS = ("isolation_forest", "lof", "ocsvm")
EXTRA_MODELS = ("rule_based_baseline", "isolation_forest_tuned", "ensemble_majority_vote")
ALL_MODELS = MAIN_MODELS + EXTRA_MODELS
RULE_MODEL = "rule_based_baseline"

# Label sources, from the strongest ground truth to the weakest proxy.
LABEL_IP_WINDOW = "traffic_ground_truth_ip_window"
LABEL_WINDOW_FALLBACK = "traffic_ground_truth_window_fallback"
LABEL_WINDOW = "traffic_ground_truth"
LABEL_PROXY = "failed_login_proxy"

# Evaluation modes.
MODE_WARMUP = "warmup_normal_baseline"
MODE_IN_SAMPLE = "in_sample_unsupervised"
MODE_RULE = "rule_based_baseline"

# Drift threshold on the global drift score.
DRIFT_THRESHOLD = 1.0

# Live detector: windows of history kept, fallback alert threshold.
HISTORY_WINDOWS = 60
FALLBACK_THRESHOLD = 0.1
DEFAULT_ONLINE_MODEL = "isolation_forest"

# Points of the common grid curves are resampled onto.
CURVE_GRID_POINTS = 201

# One detector's results on one run, as archived and reported.
COMPARISON_COLUMNS = (
    "model",
    "precision",
    "recall",
    "f1",
    "accuracy",
    "true_negatives",
    "false_positives",
    "false_negatives",
    "true_positives",
    "roc_auc",
    "pr_auc",
    "best_threshold",
    "best_precision",
    "best_recall",
    "best_f1",
    "best_true_negatives",
    "best_false_positives",
    "best_false_negatives",
    "best_true_positives",
    "label_source",
    "evaluation_mode",
    "train_samples",
)
