"""Edge branches of the cross-run reports and alert analytics on small built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from loglens.operators import alerts as al
from loglens.operators import reports as rp
from loglens.sources import archive

RUN_SCHEMA = (
    "scenario string, run int, seed long, run_id long, started_at timestamp, model string, f1 double, best_f1 double, "
    "roc_auc double, pr_auc double, precision double, recall double, accuracy double, "
    "true_negatives long, false_positives long, false_negatives long, true_positives long, "
    "best_threshold double, best_precision double, best_recall double, best_false_positives long, best_true_positives long, "
    "label_source string, evaluation_mode string"
)


def _runs(spark, rows):
    full = []
    for scenario, run, model, f1, best_f1, started in rows:
        full.append((scenario, run, 40 + run, 1000 + run, started, model, f1, best_f1, 0.9, 0.8, 0.5, 0.5, 0.5,
                     None, 3, 2, 1, 0.4, 0.6, 0.7, 1, 2, "traffic_ground_truth", "warmup_normal_baseline"))
    return spark.createDataFrame(full, RUN_SCHEMA)


T1, T2 = dt.datetime(2025, 3, 4), dt.datetime(2025, 3, 9)


def test_load_runs_fails_without_main_models(spark):
    only_rule = _runs(spark, [("a", 1, "rule_based_baseline", 0.5, 0.6, T1)])
    with pytest.raises(ValueError):
        archive.load_runs(only_rule)
    extended = archive.load_runs(only_rule, extended=True)
    assert extended.collect()[0].true_negatives == 0  # a missing count reads as 0


def test_stats_spreads_and_rankings(spark):
    runs = archive.load_runs(_runs(spark, [
        ("a", 1, "lof", 0.8, 0.9, T1),
        ("a", 2, "lof", 0.6, 0.7, T1),
        ("a", 1, "ocsvm", 0.7, None, T1),
        ("b", 3, "lof", 0.5, 0.6, T2),
    ]))
    stats = {(r.scenario, r.model): r for r in rp.scenario_stats(runs).collect()}
    assert stats[("a", "lof")].std_f1 == pytest.approx(0.1414213562)
    assert stats[("a", "ocsvm")].std_f1 == 0.0  # one value
    assert stats[("a", "ocsvm")].mean_best_f1 is None and stats[("a", "ocsvm")].std_best_f1 is None
    overall = {r.model: r for r in rp.overall_ranking(runs).collect()}
    assert overall["ocsvm"].std_f1 is None  # fewer than two values
    assert overall["ocsvm"].rank == 1 and overall["lof"].rank == 2  # 0.7 against (0.8 + 0.6 + 0.5) / 3
    ranking = rp.scenario_ranking(rp.scenario_stats(runs)).collect()
    first = [r for r in ranking if r.scenario == "a" and r.position == 1][0]
    assert (first.model, first.winner, first.f1_text) == ("lof", "yes", "0.7000 +/- 0.1414")


def test_choose_and_headline(spark):
    rows = _runs(spark, [("a", 1, "lof", 0.8, 0.91234, T1), ("a", 2, "ocsvm", 0.7, 0.95678, T2), ("a", 2, "lof", 0.5, 0.9, T2)])
    runs = archive.load_runs(rows)
    ranking = rp.overall_ranking(runs)
    assert rp.choose_model(runs, ranking).collect()[0].asDict() == {"model": "ocsvm", "source": "ranking"}
    assert rp.choose_model(runs, ranking, "lof").collect()[0].source == "requested"
    with pytest.raises(ValueError):
        rp.choose_model(runs, ranking, "isolation_forest")
    head = rp.headline_model(ranking, rows).collect()[0]
    assert (head.model, head.source, head.model_count) == ("OCSVM", "ranking", 2)
    empty = ranking.where("false")
    fallback = rp.headline_model(empty, rows).collect()[0]
    assert (fallback.model, fallback.f1, fallback.source) == ("ocsvm", 0.9568, "latest_run")


def test_batch_overview_tie_takes_fewer_runs(spark):
    rows = _runs(spark, [("a", 1, "lof", 0.8, 0.9, T1), ("b", 2, "lof", 0.8, 0.9, T1), ("b", 3, "lof", 0.8, 0.9, T1)])
    o = rp.batch_overview(rows).collect()[0]
    assert (o.scenario_count, o.total_runs, o.runs_per_scenario, o.model_evaluations) == (2, 3, 1, 3)


ALERT_SCHEMA = "id long, ip string, time_window long, requests_per_window int, failed_logins int, model_name string, created_at timestamp"


def test_dedupe_keeps_first_sent(spark):
    t = dt.datetime(2025, 3, 9, 11, 0, 0)
    alerts = spark.createDataFrame([
        (1, "a", 5, 10, 0, "lof", t),
        (2, "a", 5, 30, 4, "ocsvm", t + dt.timedelta(minutes=3)),  # a restarted detector alerting again
        (4, "b", 5, 3, 0, "lof", t),
        (3, "b", 5, 9, 9, "lof", t),  # same time: the smaller id wins
    ], ALERT_SCHEMA)
    kept = {r.ip: r for r in al.dedupe_alerts(alerts).collect()}
    assert (kept["a"].id, kept["a"].requests_per_window) == (1, 10)
    assert kept["b"].id == 3


def test_estimate_when_alerts_cover_one_model(spark):
    t = dt.datetime(2025, 3, 9)
    alerts = spark.createDataFrame([(1, "a", 5, 10, 0, "lof", t), (2, "b", 6, 1, 0, "lof", t)], ALERT_SCHEMA)
    latest = _runs(spark, [("a", 2, "ocsvm", 0.7, 0.9, T2), ("a", 2, "lof", 0.6, 0.9, T2)])
    got = {r.model_name: (r.alerts, r.source) for r in al.estimated_alerts_per_model(alerts, latest).collect()}
    assert got == {"ocsvm": (3, "comparison"), "lof": (3, "comparison")}
    two = alerts.union(spark.createDataFrame([(3, "c", 7, 1, 0, "ocsvm", t)], ALERT_SCHEMA))
    got = {r.model_name: (r.alerts, r.source) for r in al.estimated_alerts_per_model(two, latest).collect()}
    assert got == {"lof": (2, "alerts"), "ocsvm": (1, "alerts")}
