"""Running totals and weighted quantiles against direct computations."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loglens.operators import ordered


def _quantile_rows():
    rows = []
    # Key 1: ties, repeated values and uneven weights.
    for v, w in [(0.5, 3), (0.5, 1), (-2.0, 2), (7.25, 1), (3.0, 5), (3.0, 0)]:
        rows.append((1, v, w))
    # Key 2: one row.
    rows.append((2, 4.0, 1))
    # Key 3: nulls and zero weights around two real rows.
    rows += [(3, None, 4), (3, 1.0, 0), (3, -1.0, 2), (3, 9.0, 1)]
    # Key 4: many spread values, so several buckets are used.
    rng = random.Random(7)
    rows += [(4, rng.uniform(-1e3, 1e3) ** 3, rng.randint(1, 4)) for _ in range(300)]
    return rows


@pytest.mark.parametrize("q", [0.0, 0.3, 0.5, 0.7, 1.0])
def test_weighted_quantile_matches_spark_percentile(spark, q):
    df = spark.createDataFrame(_quantile_rows(), "k int, v double, w long")
    ours = ordered.weighted_quantile(df, ["k"], "v", "w", q, buckets=4)
    expected = (
        df.where((F.col("w") > 0) & F.col("v").isNotNull())
        .groupBy("k")
        .agg(F.percentile("v", F.lit(q), F.col("w")).alias("quantile"))
    )
    got = {r.k: r.quantile for r in ours.collect()}
    want = {r.k: r.quantile for r in expected.collect()}
    assert got.keys() == want.keys()
    for k, value in want.items():
        assert got[k] == pytest.approx(value, rel=1e-12, abs=1e-12)


def test_running_totals_many_buckets_per_key(spark, monkeypatch):
    # Force several rows-per-bucket splits so the offsets between buckets are exercised.
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 7)
    rng = random.Random(3)
    rows = [(k, float(i) + rng.random(), rng.randint(0, 5)) for k in (1, 2) for i in range(120)]
    rows.append((3, 1.0, 9))
    df = spark.createDataFrame(rows, "k int, x double, c long")
    out = ordered.running_totals(df, ["k"], "x", ["c"], buckets=1).collect()
    for k in (1, 2, 3):
        mine = sorted((r.x, r.cum_c, r.position) for r in out if r.k == k)
        total, pos = 0, 0
        for x, c in sorted((x, c) for kk, x, c in rows if kk == k):
            total += c
            pos += 1
            got = next(m for m in mine if m[0] == x)
            assert got[1:] == (total, pos)


def test_next_rows_matches_lead(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", 5)
    rng = random.Random(5)
    rows = [(k, rng.uniform(-50, 50) ** 3, float(i)) for k in (1, 2) for i in range(80)]
    rows += [(3, 0.25, 1.0)]  # a key with one row
    rows += [(4, 1.0, 2.0), (4, 1e9, 3.0)]  # two far-apart rows: empty bands between them
    df = spark.createDataFrame(rows, "k int, x double, y double")
    got = {
        (r.k, r.x): (r.next_x, r.next_y, r.is_first)
        for r in ordered.next_rows(df, ["k"], "x", ["y"], buckets=3).collect()
    }
    assert len(got) == len(rows)
    for k in (1, 2, 3, 4):
        pts = sorted((x, y) for kk, x, y in rows if kk == k)
        for i, (x, _) in enumerate(pts):
            nxt = pts[i + 1] if i + 1 < len(pts) else (None, None)
            assert got[(k, x)] == (nxt[0], nxt[1], i == 0)


def test_running_totals_and_next_rows_with_special_values(spark):
    # Nulls sort first, then -inf, finite values, +inf and NaN last, as Spark orders them.
    nan, inf = float("nan"), float("inf")
    xs = [None, -inf, -3.0, 0.0, 2.5, 1e6, inf, nan]
    df = spark.createDataFrame([(1, x, 1) for x in xs], "k int, x double, c long")
    totals = ordered.running_totals(df, ["k"], "x", ["c"], buckets=4).orderBy("position").collect()
    assert [r.cum_c for r in totals] == list(range(1, len(xs) + 1))
    order = [r.x for r in totals]
    assert order[0] is None and order[1] == -inf and order[-2] == inf and order[-1] != order[-1]
    assert order[2:6] == [-3.0, 0.0, 2.5, 1e6]
    nxt = ordered.next_rows(df.where("x is not null"), ["k"], "x", [], buckets=4).collect()
    chain = {r.x if r.x == r.x else "nan": (r.next_x if r.next_x is None or r.next_x == r.next_x else "nan") for r in nxt}
    assert chain == {-inf: -3.0, -3.0: 0.0, 0.0: 2.5, 2.5: 1e6, 1e6: inf, inf: "nan", "nan": None}


def test_band_work_is_distributed_by_run_and_band(spark):
    # Rows arrive hash-partitioned by run alone, as a join on the run leaves them;
    # the band windows must still be spread over (run, band).
    rows = spark.range(2000).select((F.col("id") % 3).alias("k"), F.col("id").cast("double").alias("x"))
    by_run = rows.repartition("k")
    plan = by_run._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan
    for out in (
        ordered.running_totals(by_run.withColumn("c", F.lit(1)), ["k"], "x", ["c"]),
        ordered.next_rows(by_run, ["k"], "x", []),
        ordered.weighted_quantile(by_run.withColumn("w", F.lit(1)), ["k"], "x", "w", 0.5),
    ):
        text = out._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(k" in text and "_bucket" in text
        assert any("_bucket" in line for line in text.splitlines() if "hashpartitioning(k" in line)
