from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from loglens.llm import prefix_tree


def plain_tree(rows, base, head):
    """Nodes from rebuilt texts, compared one by one."""
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [turn[2:] for turn in sorted(turns)] for c, turns in own.items()}
    new = {c: own.get(base(c), [])[: head(c)] + turns[head(c) :] for c, turns in own.items()}
    members = defaultdict(list)
    for c, turns in new.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in convs if len(new[c]) == len(node))))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        leaves = sum(not children[n] for n in below)
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up_turns():
    """Invented chats with few different turns, so that many begin alike."""
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["hi", "hé", ""])) for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(c, t, "user", "same") for c in range(100, 140) for t in range(3)]  # copies
    rows += [(7, 3, "user", "hi"), (7, 3, "user", "hi"), (8, None, None, "first"), (9, 2, "user", None), (None, 0, "user", "lost")]
    return rows + [(200, t, "user", f"long {t % 3}") for t in range(700)]


def test_tree_equals_one_built_from_texts(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "STRETCH", 16)  # long conversations and node members in several stretches
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int").repartition(6)
    got = prefix_tree.prefix_tree(turns, base=F.col("conv_id") - F.col("conv_id") % 4 + 1, head=F.col("conv_id") % 5).collect()
    want = plain_tree(rows, lambda c: c - c % 4 + 1, lambda c: c % 5)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    plain = [r for r in rows if r[0] != 200]
    assert {tuple(r) for r in prefix_tree.prefix_tree(turns.where("conv_id <> 200")).collect()} == plain_tree(plain, lambda c: c, lambda c: 0)


def test_colliding_fingerprints_are_noticed(spark, monkeypatch):
    """With these tiny primes many different beginnings share a fingerprint."""
    monkeypatch.setattr(prefix_tree, "PRIMES", (11, 13, 7))
    turns = [(c, t, "user", str(c % 9 * t)) for c in range(12) for t in range(2)]
    got = prefix_tree.prefix_tree(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {tuple(r) for r in got} == plain_tree(turns, lambda c: c, lambda c: 0)


def test_no_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
