"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are projected on their leading principal directions, sorted by grid
cells of the join distance and cut into blocks.  Intervals of that sequence
are joined recursively; blocks whose boxes lie farther apart than the distance
are skipped, which is safe because a projection never lengthens a distance.
The rest are compared with one matrix product per block pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.blocks import cut_blocks, near_block_pairs, paired_blocks, spanning_links
from loglens.llm.graph import connected_components
from loglens.session import materialize

MIN_COSINE = 0.93
LEADING = 6
BLOCK = 2048
# Slack for rounding in the projections; it only keeps a few more block pairs.
SLACK = 1e-6


def _usable(vectors: DataFrame) -> DataFrame:
    """Classes of equal vectors with an equal label: (rep, weight, label, v)."""
    v = F.col("v")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("label").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    return good.groupBy("label", "v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("weight"))


def _unit(v: np.ndarray) -> np.ndarray:
    x = np.asarray(v, dtype=np.float64)
    x = x / np.max(np.abs(x))
    return x / math.sqrt(float(x @ x))


def principal_directions(classes: DataFrame, leading: int = LEADING) -> np.ndarray:
    """The leading eigenvectors of the second moments of all unit vectors, shorter vectors padded with zeros."""
    width = classes.agg(F.max(F.size("v"))).first()[0] or 1

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            x = np.zeros((len(batch), width))
            for row, v in zip(x, batch["v"], strict=True):
                row[: len(v)] = _unit(v)
            total += x.T @ x
        yield pd.DataFrame({"row": np.arange(width), "sums": list(total)})

    sums = classes.select("v").mapInPandas(moments, "row int, sums array<double>")
    cells = sums.select("row", F.posexplode("sums")).groupBy("row", "pos").agg(F.sum("col").alias("s")).toPandas()
    matrix = np.zeros((width, width))
    matrix[cells["row"], cells["pos"]] = cells["s"]
    _, directions = np.linalg.eigh((matrix + matrix.T) / 2)
    return directions[:, ::-1][:, :leading]


def _projected(classes: DataFrame, directions: np.ndarray, distance: float) -> DataFrame:
    dims = directions.shape[1]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = [_unit(v) for v in batch["v"]]
            at = np.array([u @ directions[: len(u)] for u in units]).reshape(len(units), dims)
            out = pd.DataFrame({"section": [f"{len(u)}:{label}" for u, label in zip(units, batch["label"], strict=True)]})
            out["rep"], out["weight"] = batch["rep"].to_numpy(), batch["weight"].to_numpy()
            out["unit"] = [u.tobytes() for u in units]
            for i in range(dims):
                out[f"p{i}"] = at[:, i]
                out[f"g{i}"] = np.floor(at[:, i] / distance).astype("int64")
            yield out

    columns = ", ".join(f"p{i} double, g{i} long" for i in range(dims))
    return classes.mapInPandas(project, f"section string, rep long, weight long, unit binary, {columns}")


def _compare(min_cosine: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, other = np.frombuffer(row.l_ids, "<i8"), np.frombuffer(row.r_ids, "<i8")
                a = np.frombuffer(row.l_units, "<f8").reshape(len(ids), -1)
                b = np.frombuffer(row.r_units, "<f8").reshape(len(other), -1)
                near = a @ b.T >= min_cosine
                if row.left_seq == row.right_seq:
                    near |= near.T
                    np.fill_diagonal(near, True)
                    ids_, counts = ids, near @ np.frombuffer(row.r_weights, "<i8")
                else:
                    ids_ = np.concatenate([ids, other])
                    counts = np.concatenate([near @ np.frombuffer(row.r_weights, "<i8"), near.T @ np.frombuffer(row.l_weights, "<i8")])
                i, j = np.nonzero(near)
                high, low = spanning_links(ids[i], other[j])
                some = counts > 0
                yield pd.DataFrame(
                    {
                        "a": np.concatenate([ids_[some], high]),
                        "b": np.concatenate([ids_[some], low]),
                        "n": np.concatenate([counts[some], np.zeros(len(high), np.int64)]),
                    }
                )

    return compare


def near_duplicate_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept), one per row of ``table``.

    Vectors with equal, non-null labels and equal lengths are linked when their
    cosine is at least ``min_cosine``.  ``n_links`` counts the other rows linked
    directly, copies included; ``component_id`` is the smallest id reachable
    and ``kept`` marks it.  Vectors that are null, zero or hold a null or
    non-finite component have no links.  Rows with a null id are never linked.
    """
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    classes = materialize(_usable(rows.where("vec_id is not null")))
    distance = math.sqrt(2 - 2 * min_cosine)
    directions = principal_directions(classes)
    dims = directions.shape[1]
    blocks = cut_blocks(
        _projected(classes, directions, distance),
        order=[*[f"g{i}" for i in range(dims)], "rep"],
        coords=[f"p{i}" for i in range(dims)],
        size=BLOCK,
        pack=lambda part: {
            "ids": part["rep"].to_numpy("<i8").tobytes(),
            "weights": part["weight"].to_numpy("<i8").tobytes(),
            "units": b"".join(part["unit"]),
        },
        payload="ids binary, weights binary, units binary",
    )
    pairs = near_block_pairs(blocks, dims, distance + SLACK, power=2)
    found = materialize(paired_blocks(blocks, pairs, ["ids", "weights", "units"]).mapInPandas(_compare(min_cosine), "a long, b long, n long"))
    counts = found.where("a = b").groupBy(F.col("a").alias("rep")).agg((F.sum("n") - 1).alias("n_links"))
    parts = connected_components(found.where("a != b").select("a", "b"))
    results = counts.join(parts, counts.rep == parts.node, "left").select("rep", "n_links", F.coalesce("component", "rep").alias("component_id"))
    of_class = classes.join(results, "rep").select("label", "v", "n_links", "component_id")
    return rows.join(of_class, ["label", "v"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )
