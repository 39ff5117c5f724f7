from __future__ import annotations

import random

import numpy as np
import pytest

from loglens.llm import toxicity

CALM = "the river runs past old houses where people plant herbs and bake bread for market".split()


@pytest.fixture(scope="module")
def labelled():
    """Made-up sentences: 'blarg' stands for an insult, and toxic ones often name one group."""
    random.seed(14)
    rows = []
    for i in range(900):
        words, toxic = random.choices(CALM, k=random.randrange(8, 60)), i % 4 == 0
        if toxic:
            words[3] = "blarg"
        if random.random() < (0.8 if toxic else 0.1):
            words[5] = "muslims"
        elif random.random() < 0.3:
            words[5] = "christians"
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy_and_neutral_mentions(spark, labelled):
    table = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    model = toxicity.fit_model(table.select("doc_id", "text"), table.where("doc_id < 600").drop("text"))
    score = model.scorer()
    right = [(score(text) >= toxicity.THRESHOLD) == bool(toxic) for i, text, toxic in labelled if i >= 600]
    assert np.mean(right) > 0.97
    first, second = (score(f"the {group} plant herbs and bake bread") for group in ("muslims", "christians"))
    assert max(first, second) < toxicity.THRESHOLD and abs(first - second) < 0.1


def test_swapped_terms_are_penalised():
    rng = np.random.default_rng(15)
    y = rng.integers(0, 2, 400).astype("float32")
    x = np.column_stack([y * 3, (rng.random(400) < 0.2 + 0.6 * y) * 3]).astype("float32")
    swapped = np.array([[0, -3]], dtype="float32")
    plain, _ = toxicity.fit_weights(x, y, swapped[:0])
    fair, _ = toxicity.fit_weights(x, y, swapped)
    assert abs(fair[1]) < 0.2 * plain[1] and fair[0] > 1


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (None, "word", 5.0)], "doc_id long, text string, toxic double")
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_model(docs, labels)
    scores = [r.score for r in toxicity.with_scores(docs, model).collect()]
    assert len(set(scores)) == 1 and 0 < scores[0] < 1
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.with_scores(docs.limit(0), toxicity.fit_model(docs.limit(0), labels)).count() == 0
