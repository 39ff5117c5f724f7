"""DataFrame-in, DataFrame-out operators: features, labels, detectors, evaluation, reports."""
