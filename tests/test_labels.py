"""Label sources and training-row choice on small hand-built runs."""

from __future__ import annotations

from loglens.operators import features as feat
from loglens.operators import labels as lab

LOG_SCHEMA = "run_id long, time double, ip string, endpoint string, status string"
LABEL_SCHEMA = "run_id long, time double, label string, client_ip string"


def _two_clients_four_windows(run_id, fail_at=None):
    rows = []
    for w in range(4):
        for ip in ("a", "b"):
            status = "fail" if fail_at == (ip, w) else "ok"
            rows.append((run_id, w * 10 + 1.0, ip, "/login" if status == "fail" else "/", status))
            rows.append((run_id, w * 10 + 2.0, ip, "/", "ok"))
    return rows


def _labels(run_id, attack_window, attack_ip, normal_windows=(0, 1, 3)):
    rows = [(run_id, 0.0, None, None)]  # the metadata row carries no label
    for w in normal_windows:
        for ip in ("a", "b"):
            rows.append((run_id, w * 10 + 1.5, "normal", ip))
    if attack_window is not None:
        rows.append((run_id, attack_window * 10 + 1.5, "attack", attack_ip))
        rows.append((run_id, attack_window * 10 + 1.6, "Attack", "b"))  # wrong case: ignored
    return rows


def _frames(spark):
    logs = (
        _two_clients_four_windows(1)
        + _two_clients_four_windows(2)
        + _two_clients_four_windows(3)
        + _two_clients_four_windows(4, fail_at=("a", 1))
        + _two_clients_four_windows(5)
        + [(6, 1.0, "a", "/", "ok"), (6, 11.0, "a", "/", "ok")]
    )
    labels = (
        _labels(1, 2, "a")
        + _labels(2, 2, "zzz")
        + _labels(3, 2, "")
        + _labels(4, None, None)
        + _labels(5, 0, "a", normal_windows=(1, 2, 3))
    )
    features = feat.window_features(spark.createDataFrame(logs, LOG_SCHEMA))
    targets = lab.label_targets(spark.createDataFrame(labels, LABEL_SCHEMA))
    return features, targets


def test_label_sources(spark):
    features, targets = _frames(spark)
    rows = lab.labelled_features(features, targets).collect()
    source = {r.run_id: r.label_source for r in rows}
    assert source[1] == "traffic_ground_truth_ip_window"
    assert source[2] == "traffic_ground_truth_window_fallback"
    assert source[3] == "traffic_ground_truth"
    assert source[4] == "failed_login_proxy"
    positive = {(r.run_id, r.ip, r.window) for r in rows if r.y_true == 1}
    assert {p for p in positive if p[0] == 1} == {(1, "a", 2)}
    assert {p for p in positive if p[0] == 2} == {(2, "a", 2), (2, "b", 2)}
    assert {p for p in positive if p[0] == 3} == {(3, "a", 2), (3, "b", 2)}
    assert {p for p in positive if p[0] == 4} == {(4, "a", 1)}


def test_training_branches(spark):
    features, targets = _frames(spark)
    labelled = lab.labelled_features(features, targets)
    rows = lab.training_frame(labelled, targets).collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append(r)
    assert 6 not in by_run  # fewer than three feature rows
    run1 = by_run[1]
    assert {r.evaluation_mode for r in run1} == {"warmup_normal_baseline"}
    assert sorted((r.ip, r.window) for r in run1 if r.is_train) == [("a", 0), ("a", 1), ("b", 0), ("b", 1)]
    assert {r.train_samples for r in run1} == {4}
    run4 = by_run[4]
    assert {r.evaluation_mode for r in run4} == {"in_sample_unsupervised"}
    assert all(r.is_train for r in run4) and {r.train_samples for r in run4} == {8}
    run5 = by_run[5]  # the attack starts in the first window: no warm-up, normal rows instead
    assert {r.evaluation_mode for r in run5} == {"warmup_normal_baseline"}
    assert sorted((r.ip, r.window) for r in run5 if r.is_train) == sorted(
        (r.ip, r.window) for r in run5 if r.y_true == 0
    )
    warm = lab.warmup_baseline(features, targets).where("run_id = 5").count()
    assert warm == 0
