from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import multi_index


def found_share(got, rows, top):
    """The share of true neighbours found; every row found is checked."""
    lists = defaultdict(list)
    for r in got:
        lists[r.query_id].append((r.rank, r.vec_id, r.score))
    vectors = {i: np.array(v, dtype=float) for i, v in rows}
    hits = total = 0
    for query in (i for i in vectors if i % 20 == 0):
        scores = {i: float(vectors[query] @ v) for i, v in vectors.items() if i != query}
        true = sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:top]
        mine = sorted(lists[query])
        assert [r for r, _, _ in mine] == list(range(1, len(true) + 1))
        assert [s for _, _, s in mine] == pytest.approx([scores[i] for _, i, _ in mine], rel=1e-12, abs=1e-12)
        assert mine == sorted(mine, key=lambda m: (-m[2], m[1]))
        hits, total = hits + len({i for _, i, _ in mine} & set(true)), total + len(true)
    return hits / total


@pytest.mark.parametrize("spread", [0.05, 5.0])  # tight clusters, or hardly any structure
def test_most_true_neighbours_are_found(spark, monkeypatch, spread):
    monkeypatch.setattr(multi_index, "CELL", 20)
    monkeypatch.setattr(multi_index, "BIN", 64)
    monkeypatch.setattr(multi_index, "QUERIES", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 12))
    rows = [(i, (centres[i % 40] + spread * rng.normal(size=12)).tolist()) for i in range(2000)]
    rows += [(3000 + i, rows[20][1]) for i in range(300)]  # copies, queries among them
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, bin int").repartition(5)
    got = multi_index.nearest_neighbours(table, F.col("vec_id") % 20 == 0, top=10).collect()
    assert found_share(got, rows, 10) >= 0.9


def test_clustered_vectors_need_a_short_walk(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "CELL", 20)
    rng = np.random.default_rng(4)
    centres = 10 * rng.normal(size=(40, 12))
    entries = spark.createDataFrame([(i, (centres[i % 40] + 0.1 * rng.normal(size=12)).tolist()) for i in range(4000)], "id long, v array<double>")
    index = multi_index.fit_index(entries, entries.where("id % 20 = 0"), top=10)
    assert index.sizes.sum() == 4000
    assert index.enough < 400
    walk = list(index.walk(centres[0]))
    nearness = [index.left[c // len(index.right)] @ centres[0][:6] + index.right[c % len(index.right)] @ centres[0][6:] for c in walk]
    assert nearness == sorted(nearness, reverse=True)
    assert sorted(walk) == np.flatnonzero(index.sizes).tolist()


def test_unusable_vectors_and_repeated_ids(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [2.0, 0.0]), (2, [2.0]), (3, None), (4, []), (5, [0.0, 0.0])]
    rows += [(6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (None, [1.0, 1.0]), (20, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {tuple(r) for r in multi_index.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()}
    assert got == {(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 1, 1, 0.0), (0, 2, 2, 0.0)}
    assert multi_index.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
