"""The scores of live logs by detectors fitted on the same rows."""

from __future__ import annotations

import json

from loglens.operators.detectors.forest import fit_isolation_forest
from loglens.operators.features import window_features


def test_a_row_goes_to_its_forest_once(spark):
    """All trees of a small run use every row; the rows still reach the task that grows them only once."""
    rows = [(1, f"c{i}", i, float(i), float(i % 7), True) for i in range(60)]
    frame = spark.createDataFrame(rows, "run_id long, ip string, window long, a double, b double, is_train boolean")
    forest = fit_isolation_forest(frame, trees=20, features=["a", "b"])
    assert "explode" not in forest._jdf.queryExecution().optimizedPlan().toString()
    fitted = forest.first()
    assert (fitted.psi, fitted.trees) == (60, 20) and max(fitted.feature) == 1
