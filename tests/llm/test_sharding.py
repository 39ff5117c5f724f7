from __future__ import annotations

import zlib
from itertools import combinations_with_replacement

import numpy as np

from loglens.llm.sharding import assign_shards, cut_points, smallest_capacity


def best_capacity(sizes, shards):
    cuts = combinations_with_replacement(range(len(sizes) + 1), shards - 1)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)), strict=True)) for c in cuts)


def test_capacity_and_cuts_against_all_partitions():
    rng = np.random.default_rng(7)
    for _ in range(150):
        sizes = rng.integers(1, 30, rng.integers(0, 8)).astype("int64")
        shards = int(rng.integers(1, 5))
        best = best_capacity(sizes.tolist(), shards)
        cuts = cut_points(sizes, shards)
        assert smallest_capacity(sizes, shards) == best
        assert len(cuts) == shards + 1 and cuts[0] == 0 and cuts[-1] == len(sizes) and (np.diff(cuts) >= 0).all()
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)) <= best


def test_shards_keep_equal_texts_together_and_number_rows(spark):
    texts = [None, "", "é" * 50, *["copied text"] * 300, *[f"text {i} " * (i % 7) for i in range(600)]]
    rows = [(i, t, 9, "clash") for i, t in enumerate(texts)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int, size string"), shards=4).toPandas()
    assert sorted(got["doc_id"]) == list(range(len(texts)))
    for row in got.itertuples():
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (len(data) + 1, zlib.crc32(data), "bytes")
    assert got.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in got.groupby("shard"))
    totals = got.groupby("shard")["size"].sum()
    assert len(totals) == 4 and totals.max() - totals.min() < 400


def test_repeated_rows_and_empty_table(spark):
    same = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    assert sorted(r.slot for r in assign_shards(same).collect()) == [0, 1, 2]
    assert assign_shards(same.limit(0)).count() == 0
