from __future__ import annotations

import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
import xxhash

from loglens.llm import simhash
from tests.llm.brute import components

PROSE = "the quick brown fox jumps over one lazy dog while seven clever owls watch from an old oak tree near our quiet river".split()


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    n = min(4, len(words))
    hashes = [xxhash.xxh64(" ".join(words[i : i + n]).encode(), seed=42).intdigest() for i in range(len(words) - n + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def texts():
    random.seed(6)
    out = []
    for _ in range(60):
        words = random.choices(PROSE, k=random.choice([3, 30, 400]))
        out.append(" ".join(words))
        changed = list(words)
        changed[random.randrange(len(words))] = "ÄNDERUNG"
        out.append("\n".join(changed))
    return [*out, out[0], out[0].upper(), "", None, " \t\n", "a b\x1cc", "x " * 30_000]


def test_groups_equal_a_comparison_of_all_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)  # several tiles
    rows = [(i, "clash", t, 0, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, bits string, text string, component long, fingerprint string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: g[0] for i, g in got.items()} == prints
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 4]
    assert {i: g[1] for i, g in got.items()} == components(prints, links)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g[1] for g in got.values()})


def test_few_fingerprints_of_a_tile_are_compared_bit_by_bit(monkeypatch):
    codes = np.random.default_rng(8).integers(0, 2**64, 4000, dtype="u8")
    codes[:600:2] = codes[1:601:2] ^ np.uint64(0x8000000000000101)  # 300 pairs that differ in three bits
    codes = np.array(sorted(codes.tolist(), key=lambda c: (*[(c >> 16 * i & 0xFFFF).bit_count() for i in range(4)], c)), dtype="u8")
    monkeypatch.setattr(simhash, "ROWS_AT_ONCE", 8)  # in proportion to the small tile
    compared = []

    def counted(values):
        compared.append(values.size if values.dtype == np.uint64 else 0)
        return np.bitwise_count(values)

    monkeypatch.setattr(simhash, "np", SimpleNamespace(**vars(np) | {"bitwise_count": counted}))
    tile = pd.DataFrame({"l_codes": [codes.tobytes()], "r_codes": [codes.tobytes()], "left_seq": [0], "right_seq": [0]})
    links = pd.concat(simhash._compare(4)([tile])).astype("uint64")
    distances = np.bitwise_count(codes[:, None] ^ codes[None, :])
    want = {tuple(sorted(codes[[i, j]].tolist())) for i, j in np.argwhere(distances <= 4).tolist() if i < j}
    assert len(want) >= 300 and {tuple(sorted(p)) for p in links.to_numpy().tolist()} == want
    assert sum(compared) < len(codes) ** 2 / 2


def test_repeated_and_missing_ids(spark):
    rows = [(1, "one text here"), (1, "one text here"), (None, "one text here"), (None, "quite another text there")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = simhash.near_duplicate_groups(docs).collect()
    assert sorted((r.component_id for r in groups), key=str) == [1, 1, 1, None]
    assert sorted((r.doc_id for r in simhash.keep_one_per_group(docs).collect()), key=str) == [1, None]


def test_different_texts_with_one_id_or_none_all_stay(spark):
    texts = ["alpha beta gamma delta", "one two three four five", "red green blue white black", "north east south west"]
    rows = [(None, t) for t in texts[:3]] + [(7, texts[3]), (7, "up down left right"), (None, texts[3]), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_per_group(docs).collect()]
    assert sorted(kept, key=str) == sorted(rows[:5], key=str)


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
