"""Ranked lexical search of many items at once, with the usual roles reversed.

The items' terms form an inverted index that every task receives.  Documents
stream through it: each one's term counts are looked up, its score is added up
for all items that share a term with it, and every item keeps a heap of its best
documents.  The heaps of all tasks are merged at the end.  Documents are never
shuffled; a first scan takes the counts that the weights of terms need.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP = 20
# Text bytes of the items in one index; more items are searched in several rounds.
INDEX_BYTES = 16 << 20
# Scores held at a time: documents times items.
SCORES = 1 << 20
# Heaps merged by one group of the first merge.
HEAPS = 256

# ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
_LOWER = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def split_terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and digits and of characters beyond ASCII."""
    return text.translate(_LOWER).split()


class ItemIndex:
    """Which items hold which terms, and how often."""

    def __init__(self, texts: Iterable[bytes]):
        self.terms: dict[bytes, int] = {}
        found = []
        for item, text in enumerate(texts):
            for term, times in Counter(split_terms(text)).items():
                found.append((self.terms.setdefault(term, len(self.terms)), item, times))
        lists = np.array(sorted(found), dtype=np.int64).reshape(-1, 3)
        self.items, self.times = lists[:, 1], lists[:, 2]
        self.starts = np.searchsorted(lists[:, 0], np.arange(len(self.terms) + 1))

    def counts(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The indexed terms among ``words`` and their numbers of occurrences."""
        ids = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        return np.unique(ids[ids >= 0], return_counts=True)

    def add_up(self, docs: np.ndarray, terms: np.ndarray, gains: np.ndarray, out: np.ndarray) -> None:
        """Add each document's gain for a term to ``out[document, item]`` for the items of that term."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(self.starts[terms] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        np.add.at(out, (np.repeat(docs, sizes), self.items[at]), np.repeat(gains, sizes) * self.times[at])


def _statistics(texts: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and documents per indexed term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = index.value.terms
        totals = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                words = split_terms(text)
                totals[-2] += bool(words)
                totals[-1] += len(words)
                totals[[known[w] for w in known.keys() & set(words)]] += 1
        some = np.flatnonzero(totals)
        yield pd.DataFrame({"term": some, "n": totals[some]})

    size = len(index.value.terms)
    sums = texts.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(size + 2, np.int64)
    totals[sums["term"]] = sums["n"]
    return int(totals[-2]), int(totals[-1]), totals[:size]


def _best_per_task(texts: DataFrame, index, n_items: int, top: int) -> DataFrame:
    """Rows (item, score, doc_id, task): each task's best documents per item."""
    n_docs, length, held = _statistics(texts, index)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = index.value
        heaps: list[list[tuple]] = [[] for _ in range(n_items)]
        worst = np.ones(n_items, np.int64)  # what a document must reach to enter an item's heap
        found: list[tuple] = []
        task = 0

        def enter() -> None:
            scores = np.zeros((len(found), n_items), np.int64)
            docs = np.repeat(np.arange(len(found)), [len(terms) for _, terms, _ in found])
            items.add_up(docs, np.concatenate([terms for _, terms, _ in found]), np.concatenate([gains for _, _, gains in found]), scores)
            for doc, item in zip(*np.nonzero(scores >= worst), strict=True):
                heap, entry = heaps[item], (int(scores[doc, item]), *found[doc][0])
                if len(heap) < top:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                if len(heap) == top:
                    worst[item] = heap[0][0]
            found.clear()

        for batch in batches:
            for doc_id, known, text, task in zip(batch["doc_id"], batch["known"], batch["text"], batch["task"], strict=True):
                words = split_terms(text)
                terms, times = items.counts(words)
                if len(terms):
                    size = 75 + 25 * len(words) * n_docs // length
                    gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * size))
                    # Of equal scores the smallest id is best and a missing one worst.
                    found.append(((known, -doc_id), terms, gains))
                    if len(found) * n_items >= SCORES:
                        enter()
        if found:
            enter()
        rows = [(item, score, -doc if known else None, task) for item, heap in enumerate(heaps) for score, known, doc in heap]
        item, score, doc_id, at = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pd.DataFrame({"item": item, "score": score, "doc_id": pd.array(doc_id, "Int64"), "task": at})

    return texts.mapInPandas(search, "item long, score long, doc_id long, task int")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    top: int = TOP,
) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the ``top`` best documents of each item, best first.

    A term weighs more the fewer documents hold it, and counts less with every
    repeat and in documents longer than the average; all scores are whole
    numbers.  Only documents with a score above 0 are listed, equal scores by
    ascending id, missing ids last.  Null and empty texts have no terms.  Every
    row of ``docs`` is a document of its own, repeated rows included; repeated
    rows of ``items`` count once, and an id with several texts gets a list for
    each.
    """
    spark = docs.sparkSession
    kind = items.schema[item_id_col].dataType.simpleString()
    doc_id = F.col(id_col).cast("long")
    texts = docs.select(
        F.coalesce(doc_id, F.lit(0)).alias("doc_id"),
        doc_id.isNotNull().alias("known"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.spark_partition_id().alias("task"),
    )
    asked = items.select(F.col(item_id_col).alias("item_id"), F.coalesce(F.col(item_text_col), F.lit("")).cast("binary").alias("text")).distinct()
    rounds = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_BYTES
    best = None
    for round_ in range(rounds):
        part = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == round_).orderBy("item_id", "text").collect()
        if not part:
            continue
        index = spark.sparkContext.broadcast(ItemIndex(item.text for item in part))
        names = spark.createDataFrame([(number, item.item_id) for number, item in enumerate(part)], f"item long, item_id {kind}")
        found = _best_per_task(texts, index, len(part), top).join(names, "item").withColumn("round", F.lit(round_))
        best = found if best is None else best.union(found)
    if best is None:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    group = Window.partitionBy("round", "item", F.floor(F.col("task") / HEAPS)).orderBy(*order)
    merged = best.withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= top)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("round", "item").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
