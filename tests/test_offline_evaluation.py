"""The whole offline job."""

from __future__ import annotations

from loglens.constants import ALL_MODELS
from loglens.plans import detection


def test_all_outputs_come_from_one_threshold_sweep(spark, sf_small, monkeypatch, tmp_path):
    sweeps, sweep = [], detection.ev.threshold_sweep
    monkeypatch.setattr(detection.ev, "threshold_sweep", lambda *args: sweeps.append(args) or sweep(*args))
    found = detection.offline_evaluation(spark, sf_small, str(tmp_path / "out"))
    assert {r.model for r in found.select("model").distinct().collect()} == set(ALL_MODELS)
    assert len(sweeps) == 1
