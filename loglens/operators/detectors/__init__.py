"""Learned anomaly detectors on Spark: isolation forest, local outlier factor, one-class SVM.

All three work on the run's *distinct* feature vectors with multiplicities:
traffic features are small counts, so many rows share one vector.  Fitting
reads only bounded per-run samples or the distinct training vectors;
scoring spreads each run's distinct vectors over salted groups that each
receive a copy of the run's (small) fitted model, so a run that holds a
large share of the data still runs on many tasks.  Scores are joined back
to the rows by key.
"""
