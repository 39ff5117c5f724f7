from __future__ import annotations

import numpy as np

from loglens.llm import embeddings
from tests.llm.brute import components


def test_links_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 8)  # many blocks, some of them skipped
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.15 * (i % 4)).tolist() for i in range(150)]
    rows = [(i, v, i % 3 if i % 10 else None, "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, vectors[1][:5]]
    rows += [(200 + i, v, 1, "clash") for i, v in enumerate(odd)]
    rows += [(300 + i, vectors[1], 1, "clash") for i in range(20)]  # copies
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, section string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicate_vectors(table).collect()}

    def cosine(a, b):
        a, b = np.array(a, dtype=float), np.array(b, dtype=float)
        return a @ b / np.sqrt(a @ a) / np.sqrt(b @ b)

    good = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links = [(a[0], b[0]) for a in good for b in good if a[0] < b[0] and a[2] == b[2] and len(a[1]) == len(b[1]) and cosine(a[1], b[1]) >= 0.93]
    roots = components([r[0] for r in rows], links)
    count = {r[0]: sum(r[0] in link for link in links) for r in rows}
    assert len(links) > 300
    assert got == {i: (count[i], roots[i], roots[i] == i) for i in roots}


def test_empty_table_and_missing_id(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0], 1), (4, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")
    assert {tuple(r) for r in embeddings.near_duplicate_vectors(table).collect()} == {(None, 0, None, False), (4, 0, 4, True)}
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0
