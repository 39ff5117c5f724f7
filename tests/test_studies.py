"""Thresholds on unseen runs, attack styles and a study that stops and goes on."""

from __future__ import annotations

import statistics

import pytest
from loglens.operators import validation as val
from loglens.plans import studies

SCORES = {  # run: (label, score) of its rows; made up for the test
    1: [(1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1)],
    2: [(1, 2.0), (0, 0.5), (0, 0.5), (1, 0.3)],
    3: [(0, 0.2), (0, 0.7)],  # one class only: it has no best threshold, but is tested like the others
    4: [(1, 0.65), (0, 0.6500000000001), (0, 0.1)],
}


def test_attack_styles(spark):
    """Client a is attacked in two styles in one window; rows without client, time, exact label or scored window do not count."""
    labels = [
        (1, 5.0, "attack", "a", "flood"), (1, 6.0, "attack", "a", "flood"), (1, 7.0, "attack", "a", "guess"), (1, 15.0, "attack", "b", None),
        (2, 5.0, "attack", "a", "flood"), (2, 5.0, "Attack", "b", "flood"), (2, 5.0, "attack", "", "flood"), (2, None, "attack", "a", "guess"),
        (2, 95.0, "attack", "a", "scan"), (2, 5.0, "normal", "b", None),
    ]
    scored = [(1, "a", 0, "m", 1), (1, "b", 1, "m", 0), (2, "a", 0, "m", 0), (2, "b", 0, "m", 1)]
    attacked = val.attacked_windows(spark.createDataFrame(labels, "run_id long, time double, label string, client_ip string, attack_style string"))
    rows = val.detection_by_style(attacked, spark.createDataFrame(scored, "run_id long, ip string, window long, model string, y_pred int")).collect()
    assert {tuple(r) for r in rows} == {("flood", "m", 2, 2, 1, 0.5), ("guess", "m", 1, 1, 1, 1.0), (None, "m", 1, 1, 0, 0.0)}


def test_study_goes_on_where_it_stopped(spark, sf_small, tmp_path, monkeypatch):
    evaluate, fitted = studies._evaluate, []

    def stops_at_second_part(spark, data_dir, runs, out):
        if len(fitted) == 1:
            raise InterruptedError
        fitted.append({r.run_id for r in runs.collect()})
        evaluate(spark, data_dir, runs, out)

    monkeypatch.setattr(studies, "_evaluate", stops_at_second_part)
    with pytest.raises(InterruptedError):
        studies.experiment_study(spark, sf_small, str(tmp_path), parts=2)
    monkeypatch.setattr(studies, "_evaluate", lambda s, d, runs, out: (fitted.append({r.run_id for r in runs.collect()}), evaluate(s, d, runs, out)))
    rows = studies.experiment_study(spark, sf_small, str(tmp_path), parts=2).collect()
    assert len(fitted) == 2 and all(fitted) and not fitted[0] & fitted[1]

    every = spark.read.parquet(f"{tmp_path}/all_runs").collect()
    assert len(every) == 6 * len(fitted[0] | fitted[1])
    for row in rows:
        f1 = [r.f1 for r in every if (r.scenario, r.model) == (row.scenario, row.model)]
        assert row.runs == len(f1) and row.mean_f1 == pytest.approx(statistics.mean(f1))
        better = [r for r in rows if r.scenario == row.scenario and (-r.mean_f1, r.model) < (-row.mean_f1, row.model)]
        assert row.position == len(better) + 1 and row.winner == ("no" if better else "yes")
    for name in ("roc", "pr", "scenario_ranking", "overall_ranking", "average_curves", "tuning_impact"):
        assert not spark.read.parquet(f"{tmp_path}/{name}").isEmpty()


def test_study_without_traffic(spark, sf_small, tmp_path):
    for name in ("access_log", "traffic_labels", "run_manifest"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert studies.experiment_study(spark, str(tmp_path), f"{tmp_path}/out").collect() == []
