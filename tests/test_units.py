"""Small hand-built inputs with values worked out by hand."""

from __future__ import annotations

import pytest

from loglens.operators import drift as dr
from loglens.operators import features as feat


LOG = "run_id long, time double, ip string, endpoint string, status string, status_code int, method string, user_agent string"


def test_window_features_by_client_and_window(spark):
    # Client p: a failed and a successful login and a server error in window 2, one read in window 3.
    rows = [
        (7, 20.0, "p", "/login", "FAIL", 401, "post", "cli"),
        (7, 24.5, "p", "/login", "success", 200, "POST", "cli"),
        (7, 29.9, "p", "/items/7", "error_500", 500, "GET", None),
        (7, 30.0, "p", "/items/7", "ok", 200, "GET", "cli"),
        (7, 29.0, "q", "/items/9", "ok", 200, "GET", "web"),
    ]
    out = {(r.ip, r.window): r for r in feat.window_features(spark.createDataFrame(rows, LOG)).collect()}
    assert {k: r.requests_per_window for k, r in out.items()} == {("p", 2): 3, ("p", 3): 1, ("q", 2): 1}
    r = out["p", 2]
    assert (r.login_attempts, r.failed_logins, r.successful_logins, r.successful_requests) == (2, 1, 1, 0)
    assert (r.error_requests, r.post_requests, r.distinct_endpoints, r.unique_user_agents) == (2, 2, 2, 2)
    assert [r.login_ratio, r.failed_login_ratio, r.error_ratio, r.request_rate] == pytest.approx([2 / 3, 0.5, 2 / 3, 0.3])


def test_missing_columns_named_sorted(spark):
    df = spark.createDataFrame([(1.0, "x")], "time double, endpoint string")
    with pytest.raises(ValueError, match="ip, status"):
        feat.window_features(df)
    with pytest.raises(ValueError, match="ip, status"):
        feat.require_log_columns(df)


def test_normalize_odd_values(spark):
    rows = [
        (1, None, "a", "/", "ok", 200, "get", "u"),
        (1, float("nan"), "a", "/", "ok", 200, "get", "u"),
        (1, -1.0, None, "/", "Fail ", None, None, None),
    ]
    df = spark.createDataFrame(rows, "run_id long, time double, ip string, endpoint string, status string, status_code int, method string, user_agent string")
    out = feat.normalize_logs(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.ip, r.method, r.user_agent, r.status, r.status_code, r.window) == ("nan", "NAN", "nan", "fail ", 0, -1)
    assert r.is_error is False


def test_rule_score_is_the_worst_share_of_a_limit(spark):
    limits = {"requests_per_window": 20, "failed_logins": 5, "failed_login_ratio": 0.8, "error_requests": 10}
    rows = [(1, "calm", 0, 5, 1, 0.2, 3), (1, "guessing", 0, 5, 5, 0.5, 0), (1, "scanning", 0, 19, 0, 0.0, 17)]
    schema = "run_id long, ip string, window long, requests_per_window long, failed_logins long, failed_login_ratio double, error_requests long"
    out = {r.ip: (r.score, r.y_pred) for r in feat.rule_scores(spark.createDataFrame(rows, schema), limits=limits).collect()}
    assert out == {"calm": (pytest.approx(0.3), 0), "guessing": (1.0, 1), "scanning": (pytest.approx(1.7), 1)}


def _scored(spark, ys, preds, scores):
    rows = [(1, "m", y, p, s) for y, p, s in zip(ys, preds, scores)]
    return spark.createDataFrame(rows, "run_id long, model string, y_true int, y_pred int, score double")


def _drift_frame(spark, base, cur):
    rows = [(1, True, False, *map(float, r)) for r in base] + [(1, False, True, *map(float, r)) for r in cur]
    return spark.createDataFrame(
        rows,
        "run_id long, is_train boolean, is_current boolean, "
        "requests_per_window double, failed_logins double, login_ratio double",
    )


FEATS = ["requests_per_window", "failed_logins", "login_ratio"]


def test_drift_in_baseline_deviations(spark):
    # Baseline means 4, 2 and 0.5 with deviations 2, 2 and 0; a constant feature counts its plain difference.
    frame = _drift_frame(spark, [(2, 0, 0.5), (2, 4, 0.5), (6, 0, 0.5), (6, 4, 0.5)], [(9, 3, 0.25), (11, 3, 0.25)])
    scores = dr.feature_drift(frame, features=FEATS, current_flag="is_current")
    found = dr.detect_drift(scores, threshold=1.25).collect()[0]
    assert found.scores == pytest.approx({"requests_per_window": 3.0, "failed_logins": 0.5, "login_ratio": 0.25})
    assert found.global_score == pytest.approx(1.25) and found.is_drift
    assert not dr.detect_drift(scores, threshold=1.3).collect()[0].is_drift
