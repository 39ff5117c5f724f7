"""Tokenized corpora as wavelet-matrix shards in document order.

A shard holds whole documents: their ids and lengths, and all their token ids
as one wavelet matrix.  Shards are rows of a Parquet table, so they are written
under Spark's commit protocol and can live in any store that Spark reaches.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import wavelet
from loglens.llm.words import WordEncoder

END_ID = 2
SHARD_TOKENS = 1 << 20
# The first ``missing`` documents of a shard have no id; ``before`` counts the tokens of earlier shards of its part.
SHARD_SCHEMA = "part int, shard int, missing int, doc_ids array<long>, lengths array<long>, before long, n_tokens long, tokens binary"
# Made-up words by which a tokenizer is judged: cases, accents, marks, digits and white space.
PROBES = ["Hello hello, HELLO.", "It's x-ray no. 42, a_b (c)", "Éte\u0301 Straße Ωmega Да, да.", "one\ttwo\n\n three  four ", "漢字 ١٢ 🙂.", "...a..b", "Dogs' (so?!) say&&& \"no\";"]


def _split(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


def _simplify(word: str) -> tuple[str, ...]:
    """Letters in lower case, and apart from the marks after them."""
    letters = word.rstrip(punctuation)
    # These two letters change with their neighbours or into several characters.
    if not letters.isalpha() or "Σ" in letters or "İ" in letters:
        return (word,)
    return (letters.lower(), word[len(letters) :]) if len(letters) < len(word) else (letters.lower(),)


@lru_cache(maxsize=2)
def _encoder(tokenizer_path: str) -> tuple[Callable[[str], np.ndarray], int]:
    """A function from text to ids, and the bits that an id needs.

    Texts are encoded word by word, which is much faster, if the tokenizer
    treats words as ``_split`` and ``_simplify`` do.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(tokenizer_path)
    model = tokenizer.model

    # How the tokenizer writes the bytes of two-byte characters.
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    signs = {b: s for c in map(chr, range(0x80, 0x800)) for b, s in zip(c.encode(), level.pre_tokenize_str(c)[0][0], strict=True)}

    def as_bytes(word: str) -> str | None:
        """``word`` as the model sees it, if it passes normalising and splitting unchanged."""
        if not (word.isalpha() and word.islower()):
            return None
        if word.isascii():
            return word
        plain = max(word) < "\u0800" and unicodedata.is_normalized("NFC", word)
        return word.encode().decode("latin-1").translate(signs) if plain else None

    def encode(words: list[str]) -> Iterator[list[int]]:
        plain = list(map(as_bytes, words))
        others = [word for word, seen in zip(words, plain, strict=True) if seen is None]
        rest = iter(tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return (next(rest).ids if seen is None else [token.id for token in model.tokenize(seen)] for seen in plain)

    def encode_whole(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    by_word = WordEncoder(_split, encode, _simplify).encode
    alike = all(np.array_equal(by_word(probe), encode_whole(probe)) for probe in PROBES)
    return by_word if alike else encode_whole, max(1, (tokenizer.get_vocab_size() - 1).bit_length())


def write_token_shards(
    docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> None:
    """Encode every text, null texts as empty, and write shards below ``path`` in ascending id order.

    ``end_id`` follows each document.  Rows with equal ids are ordered by a hash
    of the text, so that many of them share the work; null ids come first.
    """

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, planes = _encoder(tokenizer_path)
        planes = max(planes, end_id.bit_length())
        end = np.array([end_id], dtype="<u4")
        ids, missing, lengths, tokens, held, before, made = [], 0, [], [], 0, 0, 0

        def shard() -> pd.DataFrame:
            packed = wavelet.pack(np.concatenate(tokens), planes)
            found = {"part": part, "shard": made, "missing": missing, "doc_ids": ids, "lengths": lengths, "before": before, "n_tokens": held, "tokens": packed}
            return pd.DataFrame([found])

        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else 0
            for doc_id, known, text in zip(batch["doc_id"], batch["known"], batch["text"], strict=True):
                encoded = encode(text)
                if held and held + len(encoded) >= SHARD_TOKENS:
                    yield shard()
                    ids, missing, lengths, tokens, held, before, made = [], 0, [], [], 0, before + held, made + 1
                ids.append(doc_id)
                missing += not known
                lengths.append(len(encoded) + 1)
                tokens += [encoded, end]
                held += len(encoded) + 1
        if held:
            yield shard()

    doc_id, text = F.col(id_col).cast("long"), F.coalesce(F.col(text_col), F.lit(""))
    order = ["known", "doc_id", "hash"]
    texts = docs.select(F.coalesce(doc_id, F.lit(0)).alias("doc_id"), doc_id.isNotNull().alias("known"), text.alias("text"), F.xxhash64(text).alias("hash"))
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order).drop("hash")
    ordered.withColumn("part", F.spark_partition_id()).mapInPandas(shards, SHARD_SCHEMA).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, ids): each document's token ids and how many ids precede it."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc_ids, starts, tokens in _documents(batches):
            yield pd.DataFrame({"doc_id": doc_ids, "start": starts, "ids": tokens})

    return _with_starts(spark, path).mapInPandas(unpack, "doc_id long, start long, ids array<long>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32) read back from the shards below ``path``.

    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for doc_ids, starts, tokens in _documents(batches):
            yield pd.DataFrame(
                {"doc_id": doc_ids, "start": starts, "n_tokens": [len(t) for t in tokens], "ids_crc32": [zlib.crc32(t.tobytes()) for t in tokens]}
            )

    return _with_starts(spark, path).mapInPandas(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _with_starts(spark: SparkSession, path: str) -> DataFrame:
    """Shards with the number of tokens in all earlier ones.

    One total per part, a number for each task that wrote, is all that has to
    be gathered; the shards stay where they are.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    earlier = np.cumsum([0, *[row.n for row in totals]]).tolist()
    starts = spark.createDataFrame([(row.part, n) for row, n in zip(totals, earlier, strict=False)], "part int, earlier long")
    return shards.join(F.broadcast(starts), "part").withColumn("start", F.col("earlier") + F.col("before"))


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.Series, np.ndarray, list[np.ndarray]]]:
    for batch in batches:
        for ids, missing, lengths, start, data in zip(*[batch[c] for c in ("doc_ids", "missing", "lengths", "start", "tokens")], strict=True):
            doc_ids = pd.Series(ids, dtype="Int64")
            doc_ids[:missing] = pd.NA
            ends = np.cumsum(lengths)
            tokens = wavelet.WaveletMatrix(data).to_numpy().astype("<u4")
            yield doc_ids, start + ends - lengths, np.split(tokens, ends[:-1])
