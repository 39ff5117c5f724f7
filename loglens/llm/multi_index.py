"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised separately, so that K centroids for each
half make K x K cells.  A query walks through pairs of centroids in the order of
their summed nearness, taken from a heap, until the cells it has passed hold
enough vectors; those are then ranked by their exact inner product.

How many vectors are enough is measured, not guessed: a sample of queries is
compared with every vector, and the walk goes as far as ``RECALL`` of their true
neighbours need.  Vectors without any structure so get a long walk, clustered
ones a short one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize

TOP = 20
# Share of the sampled queries' true neighbours that the walk must reach.
RECALL = 0.97
# The centroids are fitted on about this many vectors, the length of the walk on about so many queries.
FIT_VECTORS = 40_000
FIT_QUERIES = 200
# Vectors in an average cell, and the most centroids per half.
CELL = 1024
MAX_CENTROIDS = 256
# Vectors compared with QUERIES queries in one step.
BIN = 4096
QUERIES = 1024


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def _sample(rows: DataFrame, total: int, size: int) -> pd.Series:
    """About ``size`` of ``total`` vectors, the same ones in every run."""
    steps = 1 << 30
    share = min(steps, size * steps // max(1, total))
    return rows.where(F.pmod(F.xxhash64("v"), F.lit(steps)) < share).select("v").distinct().orderBy("v").toPandas()["v"]


def _centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """K-means centroids of ``points``, started from an even choice of them."""
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)] if len(points) else np.zeros((1, points.shape[1]))
    for _ in range(rounds if len(points) else 0):
        nearest = _nearest(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(1) - 2 * points @ centres.T, axis=1)


@dataclass(frozen=True)
class MultiIndex:
    """Centroids of both halves, how many vectors each cell holds, and the length of a walk."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    enough: int

    @property
    def width(self) -> int:
        return self.left.shape[1] + self.right.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        half = self.left.shape[1]
        return _nearest(vectors[:, :half], self.left) * len(self.right) + _nearest(vectors[:, half:], self.right)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Filled cells from the nearest to the farthest pair of centroids."""
        half = self.left.shape[1]
        near, far = self.left @ query[:half], self.right @ query[half:]
        first, second = np.argsort(-near, kind="stable"), np.argsort(-far, kind="stable")
        near, far = -near[first], -far[second]
        heap = [(near[0] + far[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            # Each pair enters the heap once: from its left neighbour, or in the first column from above.
            if j + 1 < len(far):
                heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(near):
                heapq.heappush(heap, (near[i + 1] + far[0], i + 1, 0))
            cell = int(first[i]) * len(self.right) + int(second[j])
            if self.sizes[cell]:
                yield cell

    def visited(self, query: np.ndarray) -> list[int]:
        """The cells that a query looks into."""
        found, held = [], 0
        for cell in self.walk(query):
            found.append(cell)
            held += self.sizes[cell]
            if held >= self.enough:
                break
        return found

    @cached_property
    def bins(self) -> tuple[np.ndarray, np.ndarray]:
        """Per cell its first bin and its number of bins: small neighbours share one, large cells have several."""
        first, parts, at, held = np.zeros(len(self.sizes), np.int64), np.ones(len(self.sizes), np.int64), 0, 0
        for cell, size in enumerate(self.sizes.tolist()):
            if held and held + size > BIN:
                at, held = at + 1, 0
            first[cell], parts[cell] = at, max(1, -(-size // BIN))
            held += size
            if parts[cell] > 1:
                at, held = at + parts[cell], 0
        return first, parts


def fit_index(entries: DataFrame, queries: DataFrame, top: int = TOP, recall: float = RECALL) -> MultiIndex:
    """A multi-index of all ``entries``, fitted on samples of them and of ``queries``; both have (id, v)."""
    spark = entries.sparkSession
    total, width = entries.agg(F.count("*"), F.max(F.size("v"))).first()
    width = width or 2
    points = _matrix(_sample(entries, total, FIT_VECTORS), width)
    count = min(MAX_CENTROIDS, max(1, int((total / CELL) ** 0.5)), max(1, len(points)))
    half = width // 2
    left, right = _centroids(points[:, :half], count), _centroids(points[:, half:], count)
    empty = MultiIndex(left, right, np.zeros(len(left) * len(right), np.int64), 0)
    asked = _matrix(_sample(queries, queries.count(), FIT_QUERIES), width)
    shared = spark.sparkContext.broadcast((empty, asked))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, sample = shared.value
        sizes = np.zeros(len(index.sizes), np.int64)
        cells, scores = np.zeros((len(sample), 0), np.int64), np.zeros((len(sample), 0))
        for batch in batches:
            vectors = _matrix(batch["v"], index.width)
            found = index.cells(vectors)
            sizes += np.bincount(found, minlength=len(sizes))
            scores = np.hstack([scores, sample @ vectors.T])
            cells = np.hstack([cells, np.broadcast_to(found, (len(sample), len(found)))])
            if scores.shape[1] > top:
                best = np.argpartition(-scores, top - 1, axis=1)[:, :top]
                scores, cells = np.take_along_axis(scores, best, 1), np.take_along_axis(cells, best, 1)
        some = np.flatnonzero(sizes)
        yield pd.DataFrame({"cell": some, "n": sizes[some], "query": pd.array([None] * len(some), "Int64"), "score": np.nan})
        query = np.repeat(np.arange(len(sample)), scores.shape[1])
        yield pd.DataFrame({"cell": cells.ravel(), "n": 0, "query": pd.array(query, "Int64"), "score": scores.ravel()})

    found = materialize(entries.select("v").mapInPandas(compare, "cell long, n long, query long, score double"))
    counts = found.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    sizes = empty.sizes.copy()
    sizes[counts["cell"]] = counts["n"]
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    true = found.where("query is not null").withColumn("place", place).where(F.col("place") <= top).groupBy("query", "cell").count().toPandas()

    # How many vectors a walk passes before it has seen the cell of each true neighbour.
    index, passed = MultiIndex(left, right, sizes, 0), []
    for query, cells in true.groupby("query"):
        order = np.fromiter(index.walk(asked[query]), np.int64)
        reach = dict(zip(order.tolist(), np.cumsum(sizes[order]).tolist(), strict=True))
        passed += [reach[cell] for cell, times in zip(cells["cell"], cells["count"], strict=True) for _ in range(times)]
    enough = int(np.quantile(passed, recall, method="higher")) if passed else 0
    return MultiIndex(left, right, sizes, enough)


def _search(keep: int, width: int):
    """Compares the queries and the vectors of one bin; (query, id, score) of the ``keep`` nearest vectors of each."""

    def search(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        out = {"query": [], "asked": [], "id": [], "score": []}
        if len(queries) and len(entries):
            lowest = entries["ids"].str[0].to_numpy(np.int64)
            ids = entries["ids"].to_numpy()
            scores = _matrix(queries["v"], width) @ _matrix(entries["v"], width).T
            for query, asked, row in zip(queries["query"], queries["id"], scores, strict=True):
                some = np.flatnonzero(row >= np.partition(row, -keep)[-keep]) if len(row) > keep else np.arange(len(row))
                best = some[np.lexsort((lowest[some], -row[some]))][:keep]
                out["id"].append(np.concatenate(ids[best]))
                out["score"].append(np.repeat(row[best], [len(i) for i in ids[best]]))
                out["query"].append(np.full(len(out["id"][-1]), query))
                out["asked"].append(np.full(len(out["id"][-1]), asked))
        found = pd.DataFrame({name: np.concatenate(parts) if parts else [] for name, parts in out.items()})
        found = found[found["id"] != found["asked"]].sort_values(["query", "score", "id"], ascending=[True, False, True])
        return found.groupby("query").head(keep)

    return search


def nearest_neighbours(
    table: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", top: int = TOP, recall: float = RECALL
) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``top`` nearest vectors found for each query, nearest first.

    Queries are the rows of ``table`` for which ``is_query`` holds, and all rows
    are searched except those with the query's own id.  ``score`` is the inner
    product in double precision; equal scores go by ascending id.  Vectors that
    are null, zero or hold a null or non-finite component take no part, nor do
    rows without an id; shorter vectors count as ending in zeros.  Repeated rows
    count once, and an id with several vectors is asked once for each.
    """
    v = F.col("v")
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = materialize(rows.where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0)).distinct())
    queries = materialize(usable.where("asks").select("id", "v", F.monotonically_increasing_id().alias("query")))
    # Copies of a vector are equally near, so only its smallest ids can be among the nearest.  The
    # query's own id is left out later, once for each vector it has.
    keep = top + (queries.groupBy("id").count().agg(F.max("count")).first()[0] or 1)
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    lowest = usable.select("id", "v").distinct().withColumn("place", place).where(F.col("place") <= keep)
    entries = materialize(lowest.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    fitted = fit_index(entries, queries, top, recall)
    width, index = fitted.width, table.sparkSession.sparkContext.broadcast(fitted)

    def place_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, parts = index.value.bins
        for batch in batches:
            cells = index.value.cells(_matrix(batch["v"], width))
            yield batch.assign(bin=first[cells] + batch["part"].to_numpy() % parts[cells]).drop(columns="part")

    def place_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, parts = index.value.bins
        for batch in batches:
            met = [index.value.visited(query) for query in _matrix(batch["v"], width)]
            yield batch.assign(bins=[sorted({b for c in cells for b in range(first[c], first[c] + parts[c])}) for cells in met])

    binned = entries.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(1 << 30))).mapInPandas(place_entries, "v array<double>, ids array<long>, bin long")
    visits = queries.mapInPandas(place_queries, "id long, v array<double>, query long, bins array<long>")
    visits = materialize(visits.withColumn("bin", F.explode("bins")).drop("bins"))
    # Many queries of one bin are dealt to several tasks, each with a copy of the bin.
    groups = visits.groupBy("bin").agg(F.ceil(F.count("*") / QUERIES).alias("groups"))
    asked = visits.join(groups, "bin").withColumn("group", F.pmod(F.xxhash64("query"), F.col("groups")))
    held = binned.join(groups, "bin").withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
    held = held.select("v", "ids", F.col("bin").alias("of_bin"), F.col("group").alias("of_group")).repartition("of_bin", "of_group")
    pairs = asked.repartition("bin", "group").groupBy("bin", "group").cogroup(held.groupBy("of_bin", "of_group"))
    found = pairs.applyInPandas(_search(keep, width), "query long, asked long, id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= top).select(F.col("asked").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
