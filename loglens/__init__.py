"""loglens: anomalous-client detection over web access logs on Spark.

The library turns raw requests into per-client, per-window traffic features,
attaches ground-truth labels, picks a clean training baseline, scores the
windows with a threshold rule and with learned detectors (isolation forest,
local outlier factor, one-class SVM and their majority vote), evaluates and
calibrates those detectors with exact ROC / precision-recall curves, measures
feature drift, ranks models across many archived runs and turns live logs into
de-duplicated alerts.  Every function takes and returns Spark DataFrames.
"""

from loglens.constants import (
    CONTAMINATION,
    FEATURE_COLUMNS,
    MAIN_MODELS,
    WINDOW_SIZE,
)

__all__ = ["CONTAMINATION", "FEATURE_COLUMNS", "MAIN_MODELS", "WINDOW_SIZE"]
