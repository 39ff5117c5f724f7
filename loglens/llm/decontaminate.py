"""Documents that contain benchmark items, found by MinHash containment search.

Items are partitioned by the number of their word shingles.  Each partition
has its own sketch length: so many of an item's smallest shingle hashes that a
document holding the required share of the item must hold at least one of
them.  Documents, however long, are searched once for sketch hashes, and each
candidate pair is verified by the exact share of shingles contained.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Bits of the table that tells most foreign hashes from items' hashes: 4 MB, whatever the items.
TABLE_BITS = 25
CACHED_WORDS = 1_000_000
WORD = re.compile(r"\w+")
MIX = np.random.default_rng(5).integers(1, 1 << 63, SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ShingleHasher:
    """64-bit hashes of a text's word shingles; case and punctuation do not count."""

    def __init__(self) -> None:
        self._known: dict[str, int] = {}

    def words(self, text: str) -> np.ndarray:
        words = WORD.findall(text.lower())
        new = set(words).difference(self._known)
        if len(self._known) + len(new) > CACHED_WORDS:
            self._known.clear()
            new = set(words)
        self._known.update((w, xxhash.xxh64_intdigest(w)) for w in new)
        return np.fromiter(map(self._known.__getitem__, words), dtype=np.uint64, count=len(words))

    @staticmethod
    def shingles(words: np.ndarray, n: int) -> np.ndarray:
        """One hash per run of ``n`` words."""
        if not n or len(words) < n:
            return np.empty(0, dtype=np.uint64)
        total = np.full(len(words) - n + 1, n, dtype=np.uint64)
        for i in range(n):
            total += words[i : len(words) - n + 1 + i] * MIX[i]
        total ^= total >> np.uint64(32)
        return total * MIX[-1]


def item_sketches(items: DataFrame, id_col: str, text_col: str, min_containment: float, shingle_words: int) -> DataFrame:
    """Rows (item_id, words, hashes, sketch): distinct shingle hashes and the smallest of them.

    ``words`` is the shingle length: that of the item if it is shorter than a shingle.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = ShingleHasher()
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"], batch["text"], strict=True):
                words = hasher.words(text)
                n = min(shingle_words, len(words))
                hashes = np.unique(hasher.shingles(words, n))
                if len(hashes):
                    most = 1 << (len(hashes) - 1).bit_length()  # the largest size in the item's partition
                    length = most - int(np.ceil(min_containment * most - 1e-9)) + 1
                    rows.append((item_id, n, hashes.view("<i8"), hashes[:length].view("<i8")))
            yield pd.DataFrame(rows, columns=["item_id", "words", "hashes", "sketch"])

    kind = items.schema[id_col].dataType.simpleString()
    texts = items.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(sketch, f"item_id {kind}, words int, hashes array<long>, sketch array<long>")


def _table(sketches: DataFrame, column: str) -> np.ndarray:
    """A bit table of fixed size that has the bit of every hash in ``column``."""
    slots = sketches.select(F.explode(column).alias("hash")).select(F.shiftrightunsigned("hash", 64 - TABLE_BITS).alias("slot"))
    maps = slots.groupBy(F.bitmap_bucket_number(F.col("slot") + 1).alias("at"))
    table = np.zeros(1 << (TABLE_BITS - 3), dtype=np.uint8)
    for at, bits in maps.agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("slot") + 1))).collect():
        table[(at - 1) * len(bits) : at * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def _listed(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - TABLE_BITS)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Rows (doc_id, item_id, containment, text_hash) for every item that a document contains.

    ``containment`` is the share of the item's distinct word shingles found in
    the whole text, ``min_containment`` at least.  An item shorter than a
    shingle must occur as a whole.  Null texts and texts without words neither
    contain nor are contained.  Repeated rows give one row per distinct
    (doc_id, text, item_id).
    """
    sketches = materialize(item_sketches(items, item_id_col, item_text_col, min_containment, shingle_words))
    lengths = sorted(row[0] for row in sketches.select("words").distinct().collect())
    tables = docs.sparkSession.sparkContext.broadcast((_table(sketches, "sketch"), _table(sketches, "hashes")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = ShingleHasher()
        sketch, full = tables.value
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch["doc_id"].astype(object), batch["text_hash"], batch["text"], strict=True):
                words = hasher.words(text)
                found = [hasher.shingles(words, n) for n in lengths]
                candidates = [h[_listed(sketch, h)] for h in found]
                if any(map(len, candidates)):
                    held = np.unique(np.concatenate([h[_listed(full, h)] for h in found]))
                    rows.append((None if pd.isna(doc_id) else doc_id, text_hash, held.view("<i8"), np.unique(np.concatenate(candidates)).view("<i8")))
            for part in iter(lambda rows=iter(rows): list(islice(rows, 1000)), []):
                yield pd.DataFrame(part, columns=["doc_id", "text_hash", "held", "candidates"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")
    )
    found = texts.mapInPandas(search, f"doc_id {kind}, text_hash long, held array<long>, candidates array<long>")
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()))
    hits = found.select("row", F.explode("candidates").alias("hash"))
    pairs = hits.join(sketches.select("item_id", F.explode("sketch").alias("hash")), "hash").select("row", "item_id").distinct()
    share = F.size(F.array_intersect("held", "hashes")) / F.size("hashes")
    return (
        pairs.join(found.drop("candidates"), "row")
        .join(sketches.select("item_id", "hashes"), "item_id")
        .select("doc_id", "item_id", share.alias("containment"), "text_hash")
        .where(F.col("containment") >= min_containment - 1e-9)
        .distinct()
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without the rows whose text contains an item."""
    found = contained_items(docs, items, id_col, text_col, **settings).select(F.col("doc_id").alias("_bad_id"), F.col("text_hash").alias("_bad_text"))
    same = F.col(id_col).eqNullSafe(F.col("_bad_id")) & (F.xxhash64(text_col) == F.col("_bad_text"))
    return docs.join(found.distinct(), same, "left_anti")
