"""Shards of near-equal size in which equal texts stay together.

Texts hash to a fixed number of buckets, so all copies of a text share one.
The buckets, largest first, are the ordered atomic groups.  The smallest shard
capacity that fits them into the wanted number of shards is found by binary
search with a greedy check, and the order is cut into shards of at most that
capacity, each as near to an even share of what is left as it allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize

SHARDS = 16
# Sizes held by the driver: one long per bucket, whatever the input.
BUCKETS = 1 << 16
# Rows numbered by one task at a time.
ROWS_PER_BLOCK = 1 << 18


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity at which ``shards`` contiguous runs hold all ``sizes``."""
    ends = np.cumsum(sizes, dtype=np.int64)
    if not len(ends):
        return 0

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + capacity, side="right"))
            if at == len(ends):
                return True
        return False

    low, high = int(max(np.max(sizes), -(-ends[-1] // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_points(sizes: np.ndarray, shards: int) -> np.ndarray:
    """First group of every shard and the number of groups: ``shards`` + 1 ascending positions.

    No shard exceeds ``smallest_capacity``.  Shards beyond the number of groups are empty.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    capacity, n = smallest_capacity(sizes, shards), len(sizes)
    # earliest[s]: where shard s may begin so that it and the later ones hold the rest.
    earliest = [n]
    for _ in range(shards):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - capacity, side="left")))
    earliest = earliest[::-1]
    cuts = [0]
    for shard in range(1, shards):
        begin = cuts[-1]
        goal = ends[begin] + (ends[n] - ends[begin]) / (shards - shard + 1)
        near = int(np.searchsorted(ends, goal, side="left"))
        near -= near > begin and goal - ends[near - 1] < ends[min(near, n)] - goal
        most = int(np.searchsorted(ends, ends[begin] + capacity, side="right")) - 1
        cuts.append(max(min(near, most), earliest[shard], min(begin + 1, n) if ends[n] > ends[begin] else begin))
    return np.array([*cuts, n])


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """Rows (doc_id, size, text_crc32, law, shard, slot, grown_shard), one per row of ``docs``.

    ``size`` is the UTF-8 bytes of the text plus one; a null text counts as
    empty.  ``law`` is ``bytes``: shard sizes are as equal as whole groups of
    equal texts permit.  ``slot`` numbers the rows of a shard from 0 without
    gaps.  ``grown_shard`` is null, as all shards move when their number does.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(BUCKETS)).cast("int").alias("bucket"),
        )
    )
    totals = marked.groupBy("bucket").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas()
    totals = totals.sort_values(["size", "bucket"], ascending=[False, True])
    cuts = cut_points(totals["size"].to_numpy("int64"), shards)
    shard_of = np.zeros(BUCKETS, dtype=np.int64)
    shard_of[totals["bucket"].to_numpy("int64")] = np.searchsorted(cuts[1:-1], np.arange(len(totals)), side="right")
    spark = docs.sparkSession
    places = spark.createDataFrame(list(enumerate(shard_of.tolist())), "bucket int, shard int")

    # Blocks by row hash, not by text, so that a group of copies is numbered by many tasks.
    blocks = int(totals["n"].sum()) // (ROWS_PER_BLOCK * shards) + 8
    placed = marked.join(F.broadcast(places), "bucket").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(blocks)).cast("int")
    )
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    numbered = placed.withColumn("rank", F.row_number().over(within) - 1)
    return numbered.join(starts, ["shard", "block"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("start") + F.col("rank")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
