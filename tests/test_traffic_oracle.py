"""Traffic jobs against independent DuckDB SQL over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from loglens.plans import reference_sql as ref
from loglens.plans import traffic
from tests.oracle import assert_same_rows, duck_query

CASES = [
    ("normalize_logs", ref.NORMALIZE_LOGS_SQL),
    ("window_features", ref.WINDOW_FEATURES_SQL),
    ("label_targets", ref.LABEL_TARGETS_SQL),
    ("labelled_features", ref.LABELLED_FEATURES_SQL),
    ("warmup_baseline", ref.WARMUP_BASELINE_SQL),
    ("training_frame", ref.TRAINING_FRAME_SQL),
    ("rule_scores", ref.RULE_SCORES_SQL),
    ("confusion_counts", ref.CONFUSION_COUNTS_SQL),
    ("classification_metrics", ref.CLASSIFICATION_METRICS_SQL),
    ("threshold_sweep", ref.THRESHOLD_SWEEP_SQL),
    ("curve_areas", ref.CURVE_AREAS_SQL),
    ("best_f1_threshold", ref.BEST_F1_THRESHOLD_SQL),
    ("feature_drift", ref.FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, sql):
    result = getattr(traffic, name)(spark, sf_mid)
    assert_same_rows(result, duck_query(sf_mid, sql), rel=1e-7)
