from __future__ import annotations

import datetime as dt

from loglens.operators.alerts import alert_incidents


def test_incidents_split_at_long_gaps(spark):
    t = dt.datetime(2025, 3, 9, 8)
    minute = dt.timedelta(minutes=1)
    rows = [
        (1, "a", 100, 8, 2, "lof", t),
        (2, "a", 160, 5, 1, None, t + minute),  # 60 windows later: the same incident
        (3, "a", 221, 9, 0, "lof", t + 2 * minute),  # 61 later: a new one
        (4, "a", 100, 50, 50, "ocsvm", t + 3 * minute),  # repeated after a restart
        (5, None, 7, 1, 0, "lof", t),
    ]
    schema = "id long, ip string, time_window long, requests_per_window int, failed_logins int, model_name string, created_at timestamp"
    out = {(r.ip, r.first_window): tuple(r)[2:] for r in alert_incidents(spark.createDataFrame(rows, schema)).collect()}
    assert out == {
        ("a", 100): (160, 2, 3, 13, 3, ["lof", "ocsvm", "unknown"], t, t + 3 * minute),
        ("a", 221): (221, 1, 1, 9, 0, ["lof"], t + 2 * minute, t + 2 * minute),
        (None, 7): (7, 1, 1, 1, 0, ["lof"], t, t),
    }
