from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest

from loglens.llm import token_files, wavelet
from loglens.llm.words import WordEncoder

tokenizers = pytest.importorskip("tokenizers")


@pytest.mark.parametrize(("length", "planes", "top"), [(0, 3, 7), (1, 3, 7), (512, 5, 31), (2500, 16, 50_000), (900, 17, 90_000)])
def test_wavelet_queries(length, planes, top):
    rng = np.random.default_rng(length)
    ids = rng.integers(0, top, length)
    matrix = wavelet.WaveletMatrix(wavelet.pack(ids, planes))
    assert len(matrix) == length and (matrix.to_numpy() == ids).all()
    for i in rng.integers(0, length, 40 if length else 0).tolist():
        token, places = int(ids[i]), np.flatnonzero(ids == ids[i])
        assert matrix[i] == token
        assert matrix.count(token) == len(places) and matrix.count(token, i) == (places < i).sum()
        assert [matrix.find(token, k) for k in range(len(places) + 1)] == [*places, -1]
    assert matrix.count(top) == 0 and matrix.find(top) == -1
    with pytest.raises(ValueError, match="more than"):
        wavelet.pack(np.array([1 << planes]), planes)


def test_packing_takes_less_time_than_partitioning_by_masks():
    """For ids in no order, whose bits are scattered; the best of several runs counts."""
    ids = np.random.default_rng(3).integers(0, 1 << 16, 1 << 20).astype("u2")

    def by_masks():
        x = ids
        for bit in reversed(range(16)):
            ones = (x & x.dtype.type(1 << bit)) != 0
            x = np.concatenate([x[~ones], x[ones]])

    def seconds(work):
        start = time.process_time()
        work()
        return time.process_time() - start

    packing, masking = zip(*[(seconds(lambda: wavelet.pack(ids, 16)), seconds(by_masks)) for _ in range(7)], strict=True)
    assert min(packing) < min(masking)


def test_words_with_marks_after_them_share_their_letters():
    """Even when the memory is so small that words are forgotten all the time."""
    encoded = []

    def encode(words):
        encoded.extend(words)
        return [[len(word), ord(word[0])] for word in words]

    assert list(WordEncoder(str.split, encode, token_files._simplify).encode("Wow!!! wow, wow?! WOW")) == [3, 119, 3, 33, 3, 119, 1, 44, 3, 119, 2, 63, 3, 119]
    assert sorted(encoded) == sorted(["wow", "!!!", ",", "?!"])
    small, large = (WordEncoder(str.split, encode, token_files._simplify, cache_bytes=size) for size in (400, 1 << 20))
    for i in range(60):
        text = f"red{'a' * (i % 7)}, blue{'b' * (i % 5)}!! red green"
        assert small.encode(text).tolist() == large.encode(text).tolist()


def test_files_hold_the_tokenizers_ids_in_order(spark, tmp_path, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    random.seed(12)
    # Made-up strings with letters that change under normalising, and a special token's name.
    parts = ["It's", "can't,", "ΑΣ.", "İs", "é", "é,", "ß.", "ʹ", "...", "x1,", "\x1c", "\x85", "<|endoftext|>", "漢字。", "\t", "\n", " "]
    texts = [" ".join(random.choices(parts, k=9)) + "".join(random.choices(parts, k=9)) for _ in range(150)] + [None, "", "word " * 9000]
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)]
    random.shuffle(rows)
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 500)
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    token_files.write_token_shards(docs, str(tmp_path / "shards"), path)
    got = token_files.token_digests(spark, str(tmp_path / "shards")).orderBy("doc_id").collect()
    tokenizer, start = tokenizers.Tokenizer.from_file(path), 0
    for row, (doc_id, text, _) in zip(got, sorted(rows), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = token_files.read_token_shards(spark, str(tmp_path / "shards")).orderBy("doc_id").first()
    assert len(first.ids) == got[0].n_tokens


def test_many_missing_ids_and_other_tokenizers(spark, tmp_path):
    """Rows without an id come first, ids keep every digit, and a tokenizer that minds case is used on whole texts."""
    path = str(tmp_path / "cased.json")
    words = {"[UNK]": 0, "Red": 1, "red": 2, "blue": 3}
    cased = tokenizers.Tokenizer(tokenizers.models.WordLevel(words, unk_token="[UNK]"))
    cased.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    cased.save(path)
    big = (1 << 60) + 1
    rows = [(None, f"red {'blue ' * (i % 7)}") for i in range(300)] + [(big, "Red red"), (big - 2, "red")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    joining = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joining, "false")  # small partitions stay apart
    token_files.write_token_shards(docs, str(tmp_path / "shards"), path)
    spark.conf.set(joining, "true")
    got = token_files.read_token_shards(spark, str(tmp_path / "shards")).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None] * 300 + [big - 2, big]
    assert [r.start for r in got] == np.cumsum([0, *[len(r.ids) for r in got]])[:-1].tolist()
    assert got[-1].ids == [1, 2, 2] and got[-2].ids == [2, 2]
    assert sorted(len(r.ids) for r in got[:300]) == sorted(2 + i % 7 for i in range(300))
    assert spark.read.parquet(str(tmp_path / "shards")).select("part").distinct().count() > 2


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_shards(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), path)
    assert token_files.token_digests(spark, str(tmp_path / "none")).count() == 0
