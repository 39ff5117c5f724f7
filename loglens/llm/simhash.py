"""Near-duplicate documents by SimHash, compared exactly in tiles.

Distinct fingerprints are sorted by the population counts of their four
16-bit parts and cut into tiles.  Two fingerprints that differ in ``r`` bits
have part counts that differ by at most ``r`` in sum, so tile pairs farther
apart than that are skipped; the rest are compared bit by bit with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.blocks import cut_blocks, near_block_pairs, paired_blocks, spanning_links
from loglens.llm.graph import connected_components
from loglens.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
PARTS = 4
TILE = 8192
# Fingerprints compared with a tile at a time: few, so that their counts are close and the words stay in the processor's cache.
ROWS_AT_ONCE = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A-Z is lower-cased and words are split at ASCII white space.  Each bit is
    set if more than half of the hashed shingles, repeats included, have it.
    Texts shorter than a shingle hash as a whole; null or blank texts give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(n)], strict=False))
    hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(SEED))), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _bits(shingle_words: int):
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return bits


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, bits): one per row of ``docs``, repeated and null ids included."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), _bits(shingle_words)(F.col(text_col)).alias("bits"))


def _tiles(distinct: DataFrame) -> DataFrame:
    """Fingerprints sorted by the population counts of their parts and cut into tiles."""
    counts = {f"c{i}": F.bit_count(F.shiftrightunsigned("bits", 16 * i).bitwiseAND(0xFFFF)) for i in range(PARTS)}
    return cut_blocks(
        distinct.select(F.lit(0).alias("section"), "bits", *[c.alias(k) for k, c in counts.items()]),
        order=[*counts, "bits"],
        coords=list(counts),
        size=TILE,
        pack=lambda frame: {"codes": frame["bits"].to_numpy("int64").tobytes()},
        payload="codes binary",
    )


def _part_counts(codes: np.ndarray) -> np.ndarray:
    """The population count of each fingerprint's parts, a row per part."""
    return np.ascontiguousarray(np.bitwise_count(codes.view("<u2").reshape(-1, PARTS)).T.astype("int8"))


def _compare(max_distance: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for mine, theirs, same in zip(batch["l_codes"], batch["r_codes"], batch["left_seq"] == batch["right_seq"], strict=True):
                a, b = np.frombuffer(mine, "<u8"), np.frombuffer(theirs, "<u8")
                a_counts, b_counts, links = _part_counts(a), _part_counts(b), []
                for start in range(0, len(a), ROWS_AT_ONCE):
                    rows, counts = a[start : start + ROWS_AT_ONCE], a_counts[:, start : start + ROWS_AT_ONCE]
                    # Neighbours in a tile have much the same counts, so their box rules out most of the other tile.
                    low, high = counts.min(axis=1, keepdims=True), counts.max(axis=1, keepdims=True)
                    gaps = np.maximum(np.maximum(low - b_counts, b_counts - high), 0).sum(axis=0, dtype="int8")
                    near = np.flatnonzero(gaps <= max_distance)
                    if not len(near):
                        continue
                    i, j = np.divmod(np.flatnonzero(np.bitwise_count(rows[:, None] ^ b[near]) <= max_distance), len(near))
                    j = near[j]
                    if same:
                        i, j = i[i + start < j], j[i + start < j]
                    if len(i):
                        links.append(spanning_links(rows[i].view("<i8"), b[j].view("<i8")))
                if links:
                    ends = spanning_links(*map(np.concatenate, zip(*links, strict=True)))
                    yield pd.DataFrame({"a": ends[0], "b": ends[1]})

    return compare


def _linked(marked: DataFrame, max_distance: int) -> DataFrame:
    """Rows (bits, root, component_id), one per distinct fingerprint of ``marked``.

    ``root`` names the group of linked fingerprints and ``component_id`` is the
    smallest id in it, null where no row of the group has one.
    """
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    tiles = _tiles(classes)
    pairs = near_block_pairs(tiles, PARTS, max_distance, power=1)
    links = paired_blocks(tiles, pairs, ["codes"]).mapInPandas(_compare(max_distance), "a long, b long")
    parts = connected_components(links)
    roots = classes.join(parts, classes.bits == parts.node, "left").select("bits", F.coalesce("component", "bits").alias("root"), "first_id")
    named = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return roots.join(named, "root").select("bits", "root", "component_id")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Rows (doc_id, fingerprint, component_id), one per row of ``docs``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable by links.  Blank and
    null texts share fingerprint zero and are linked like any other.  Rows with
    a null id keep their row but never name a component that has other ids.
    Copies meet as one fingerprint, so a group of copies costs one comparison.
    """
    marked = materialize(with_fingerprints(docs, id_col, text_col, shingle_words))
    return marked.join(_linked(marked, max_distance), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Groups are told apart by their texts, not by ids: texts that share an id, or
    have none, all stay if they are no near duplicates.  A row without an id
    stays only where its whole group has none.
    """
    marked = materialize(with_fingerprints(docs, id_col, text_col, shingle_words))
    groups = _linked(marked, max_distance).toDF("_group_bits", "_root", "_kept_id")
    # The id is part of the join key, so that a large group of copies is not dealt to one task.
    kept = (F.col("_bits") == F.col("_group_bits")) & F.col(id_col).cast("long").eqNullSafe(F.col("_kept_id"))
    with_bits = docs.withColumn("_bits", _bits(shingle_words)(F.col(text_col)))
    return with_bits.join(groups, kept).dropDuplicates(["_root"]).select(*docs.columns)
