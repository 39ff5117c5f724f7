from __future__ import annotations

import random
import re

from loglens.llm.decontaminate import contained_items, drop_contaminated


def test_containment_equals_comparing_all_shingles(spark):
    random.seed(16)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(random.choices(words, k=random.choice([2, 4, 5, 30, 200])))) for i in range(40)]
    items += [(50, None), (51, " ... "), (52, items[7][1])]
    docs = []
    for i in range(120):
        body = random.choices(words, k=random.choice([3, 60, 5000]))
        if i % 3:
            passage = (random.choice(items[:40])[1]).split()
            for _ in range(random.randrange(4)):
                passage[random.randrange(len(passage))] = "changed"
            body[len(body) // 2 : len(body) // 2] = passage
        docs.append((i, ", ".join(body).upper(), "clash"))
    docs += [(500, None, "clash"), (501, "", "clash"), (None, items[20][1], "clash")]

    def shingles(text, n):
        found = re.findall(r"\w+", (text or "").lower())
        return {tuple(found[k : k + n]) for k in range(len(found) - n + 1)} if n else set()

    want = set()
    for item_id, text in items:
        n = min(5, len(re.findall(r"\w+", text or "")))
        own = shingles(text, n)
        want |= {(d[0], item_id) for d in docs if own and len(own & shingles(d[1], n)) >= 0.8 * len(own)}
    docs_df = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(docs_df, items_df).collect()} == want
    clean = drop_contaminated(docs_df, items_df)
    assert clean.columns == docs_df.columns
    assert {r.doc_id for r in clean.collect()} == {d[0] for d in docs} - {w[0] for w in want}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    items = docs.toDF("item_id", "text")
    assert contained_items(docs.limit(0), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 1
