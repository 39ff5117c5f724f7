from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from loglens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 100 - 25 + 25 * c.total() * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t]
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        out |= {(item_id, rank, None if missing else doc_id, -score) for rank, (score, missing, doc_id) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.mark.parametrize("index_bytes", [1 << 20, 100])
def test_ranking_equals_a_plain_search(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(lexical_search, "INDEX_BYTES", index_bytes)  # one round, or many
    monkeypatch.setattr(lexical_search, "SCORES", 64)
    words = ["Red", "blue", "gréen", "ΔELTA", "x9", "don't", "a-b", "İ", "und", "zwei drei"]
    docs = [(i, " ".join(words[(i * k) % 7 + k % 4] for k in range(1, 3 + i % 11)), "clash") for i in range(80)]
    docs += [(100 + i, "red blue x9", "clash") for i in range(12)]  # copies, so ties
    docs += [(None, "red blue x9", "clash"), (200, None, None), (201, "", ""), (202, " ,;\n", ""), (203, "und " * 5000, "")]
    items = [(0, "RED red x9!"), (1, "gréen İ zwei drei"), (2, None), (3, "absent"), (4, ""), (None, "don't und"), (5, "blue a b b b δELTA")]
    table = spark.createDataFrame(docs, "doc_id long, text string, task string").repartition(5)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = lexical_search.rank_documents(table, asked, top=6).collect()
    want = plain_ranking([d[:2] for d in docs], items, 6)
    assert len(want) > 20
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
