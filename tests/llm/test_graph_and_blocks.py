from __future__ import annotations

import random

from loglens.llm.blocks import near_block_pairs
from loglens.llm.graph import connected_components
from tests.llm.brute import components


def test_components_of_paths_stars_and_odd_links(spark):
    random.seed(4)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2), (2, 3)]
    links += [(random.randrange(200, 400), random.randrange(200, 400)) for _ in range(90)]
    random.shuffle(links)
    rows = [*links, (None, 5), (5, None)]
    got = dict(connected_components(spark.createDataFrame(rows, "a long, b long")).collect())
    want = components({i for link in links for i in link}, links)
    assert {i: got.get(i, i) for i in want} == want
    assert all(node != root for node, root in got.items())


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_block_pairs_within_a_radius(spark):
    random.seed(5)
    blocks = []
    for section, n in (("x", 30), ("y", 1), ("z", 9)):
        for seq in range(n):
            low = [random.uniform(0, 20) for _ in range(2)]
            blocks.append((section, seq, low[0], low[0] + 1, low[1], low[1] + 2))
    df = spark.createDataFrame(blocks, "section string, seq long, lo0 double, hi0 double, lo1 double, hi1 double")

    def gaps(a, b):
        return [max(b[i] - a[i + 1], a[i] - b[i + 1], 0) for i in (2, 4)]

    for power in (1, 2):
        got = {tuple(r) for r in near_block_pairs(df, 2, 4.0, power).collect()}
        want = {(a[0], a[1], b[1]) for a in blocks for b in blocks if a[0] == b[0] and a[1] <= b[1] and sum(g**power for g in gaps(a, b)) <= 4.0**power}
        assert got == want
