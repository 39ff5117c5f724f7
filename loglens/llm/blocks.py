"""Which blocks of a sorted sequence can hold pairs within a radius.

A sequence is cut into blocks, and each block is described by the bounding box
of a few coordinates.  Pairs of intervals are split recursively, from the whole
sequence down to single blocks; an interval pair whose boxes lie farther apart
than the radius is dropped with everything below it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize

# Children per interval: 8 x 8 child pairs are tested for each surviving pair.
FAN_BITS = 3


def cut_blocks(
    rows: DataFrame, order: list[str], coords: list[str], size: int, pack: Callable[[pd.DataFrame], dict], payload: str
) -> DataFrame:
    """Sort ``rows`` by section and ``order`` and cut each section into blocks of at most ``size`` rows.

    Returns (section, seq, lo0, hi0, ..., payload): the box of ``coords`` and
    what ``pack`` makes of a block's rows (values of the ``payload`` schema).
    ``order`` must tell all rows of a section apart, so that a repeated task
    cuts the same blocks.
    """
    kind = rows.schema["section"].dataType.simpleString()

    def block(frame: pd.DataFrame, made: int) -> pd.DataFrame:
        box = {f"{s}{i}": float(f(frame[c])) for i, c in enumerate(coords) for s, f in (("lo", np.min), ("hi", np.max))}
        return pd.DataFrame([{"at": frame["at"].iloc[0], "made": made, "section": frame["section"].iloc[0], **box, **pack(frame)}])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, made = None, 0
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            bounds = np.flatnonzero(rest["section"].to_numpy()[1:] != rest["section"].to_numpy()[:-1]) + 1
            start = 0
            for end in [*bounds, len(rest)]:
                while end - start >= size or (start < end < len(rest)):
                    stop = min(end, start + size)
                    yield block(rest[start:stop], made)
                    made, start = made + 1, stop
            rest = rest[start:].reset_index(drop=True)
        if rest is not None and len(rest):
            yield block(rest, made)

    box = ", ".join(f"lo{i} double, hi{i} double" for i in range(len(coords)))
    ranged = rows.repartitionByRange("section", *order).sortWithinPartitions("section", *order)
    blocks = materialize(
        ranged.withColumn("at", F.spark_partition_id()).mapInPandas(cut, f"at int, made int, section {kind}, {box}, {payload}")
    )
    # Blocks of a section before each partition: one small row per section and partition.
    counts = blocks.groupBy("section", "at").agg(F.count("*").alias("n"), F.min("made").alias("first"))
    before = Window.partitionBy("section").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("section", "at", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("start"))
    return blocks.join(starts, ["section", "at"]).withColumn("seq", F.col("start") + F.col("made")).drop("at", "made", "start")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as ``a``-``b`` do, at most one per node."""
    nodes, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = where[: len(a)], where[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], least)
        np.minimum.at(new, root[j], least)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    rest = root != np.arange(len(nodes))
    return nodes[rest], nodes[root[rest]]


def _gap(dims: int, power: int) -> Column:
    """Distance between the boxes of ``l`` and ``r``, to the given power."""
    parts = [
        F.pow(F.greatest(F.col(f"r.lo{i}") - F.col(f"l.hi{i}"), F.col(f"l.lo{i}") - F.col(f"r.hi{i}"), F.lit(0.0)), F.lit(power))
        for i in range(dims)
    ]
    return sum(parts[1:], parts[0])


def near_block_pairs(blocks: DataFrame, dims: int, radius: float, power: int) -> DataFrame:
    """Rows (section, left_seq, right_seq), left_seq <= right_seq, of blocks that may hold close pairs.

    ``blocks`` has ``section`` (only blocks of one section are compared),
    ``seq`` (0, 1, ... within the section) and the box ``lo0 .. hi0 ..`` of
    ``dims`` coordinates.  ``power`` 1 sums the gaps per coordinate, 2 measures
    Euclidean distance.  Pairs farther than ``radius`` apart never appear.
    """
    top = blocks.agg(F.max("seq")).first()[0]
    levels = -(-(top or 0).bit_length() // FAN_BITS)
    bounds = [f(f"{side}{i}").alias(f"{side}{i}") for i in range(dims) for side, f in (("lo", F.min), ("hi", F.max))]
    pairs = blocks.select("section", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).distinct()
    for level in reversed(range(levels)):
        node = F.shiftright("seq", FAN_BITS * level).cast("long")
        nodes = blocks.groupBy("section", node.alias("at")).agg(*bounds).withColumn("up", F.shiftright("at", FAN_BITS))
        left = nodes.select("section", F.col("up").alias("a"), F.struct("at", *[f"{s}{i}" for i in range(dims) for s in ("lo", "hi")]).alias("l"))
        right = left.select("section", F.col("a").alias("b"), F.col("l").alias("r"))
        pairs = (
            pairs.join(left, ["section", "a"])
            .join(right, ["section", "b"])
            .where((F.col("l.at") <= F.col("r.at")) & (_gap(dims, power) <= radius**power))
            .select("section", F.col("l.at").alias("a"), F.col("r.at").alias("b"))
        )
        if level:
            pairs = materialize(pairs)
    return pairs.toDF("section", "left_seq", "right_seq")


def paired_blocks(blocks: DataFrame, pairs: DataFrame, payload: list[str]) -> DataFrame:
    """Each block pair with the ``payload`` columns of both sides, prefixed ``l_`` and ``r_``."""
    def side(prefix: str, seq: str) -> DataFrame:
        return blocks.select("section", F.col("seq").alias(seq), *[F.col(c).alias(prefix + c) for c in payload])

    return pairs.join(side("l_", "left_seq"), ["section", "left_seq"]).join(side("r_", "right_seq"), ["section", "right_seq"])
