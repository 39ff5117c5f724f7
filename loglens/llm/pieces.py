"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the model's pieces reports, in one pass over a
word, every piece that ends at each character.  Each of them extends the best
path that reaches its start, and the best-scored path at the word's end is its
encoding.  For byte-pair models a path may only join two pieces that the merge
order would leave apart, which makes the result that of the merges themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.words import WordEncoder

BLANK = "▁"
# How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
# Bytes of words that a worker process remembers, and decisions on neighbouring pieces; both only save time.
CACHE_BYTES = 96 << 20
CACHED_PAIRS = 200_000


def _joined(characters: Iterable[str], pieces: Iterable[str]) -> set[str]:
    """``characters`` and all others that pieces join to them, directly or through others."""
    found, sets = set(characters), [set(p) - {BLANK} for p in pieces]
    while more := {c for chars in sets if not found.isdisjoint(chars) for c in chars} - found:
        found |= more
    return found


class PieceModel:
    """A SentencePiece model file of the unigram or byte-pair kind."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as file:
            data = file.read()
        spec = sentencepiece_model_pb2.ModelProto.FromString(data)
        kind = sentencepiece_model_pb2.TrainerSpec.ModelType
        if spec.trainer_spec.model_type not in (kind.UNIGRAM, kind.BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        self._merges = spec.trainer_spec.model_type == kind.BPE
        self._normalize = SentencePieceProcessor(model_proto=data).normalize
        self._prefixed = spec.normalizer_spec.add_dummy_prefix
        types = spec.SentencePiece.Type
        self._scores = {p.piece: p.score for p in spec.pieces if p.type == types.NORMAL}
        self._unknown = next(i for i, p in enumerate(spec.pieces) if p.type == types.UNKNOWN)
        self._unknown_score = min(self._scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == types.BYTE}
        self._automaton = ahocorasick.Automaton()
        for i, p in enumerate(spec.pieces):
            if p.type == types.NORMAL:
                self._automaton.add_word(p.piece, (i, p.piece, len(p.piece), p.score))
        self._automaton.make_automaton()
        self._surfaces = [
            bytes([int(p.piece[1:-1], 16)])
            if p.type == types.BYTE
            else b""
            if p.type == types.CONTROL
            else " ⁇ ".encode()
            if p.type == types.UNKNOWN
            else p.piece.replace(BLANK, " ").encode()
            for p in spec.pieces
        ]
        self._apart: dict[tuple[str, str], bool] = {}
        if any(BLANK in p.lstrip(BLANK) for p in self._scores):
            raise ValueError("pieces that go on after a blank are not supported")
        # No piece crosses the start of a blank, and with bytes for unknown characters, words also end
        # at line ends and where marks that no piece joins to other characters begin or end.
        cuts = f"{BLANK}*[^{BLANK}]+|{BLANK}+"
        if self._bytes:
            marks = re.escape("".join(sorted(_joined(punctuation, self._scores))))
            line = "" if any("\n" in p for p in self._scores) else "\n"
            cuts = f"{BLANK}*[^{BLANK}{line}{marks}]+|{BLANK}*[{marks}]+|{BLANK}+" + (line and f"|{line}")
        words = re.compile(cuts)
        self._words = WordEncoder(words.findall, self._encode_words, cache_bytes=CACHE_BYTES)

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text."""
        return self._words.encode(self._normalize(text))

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The normalised text that ``ids`` stand for."""
        text = b"".join(map(self._surfaces.__getitem__, np.asarray(ids).tolist())).decode("utf-8", "replace")
        return text[1:] if self._prefixed and text.startswith(" ") else text

    def _merged(self, text: str) -> list[str]:
        """``text`` after merging neighbours, best-scored and then leftmost first."""
        parts, score = list(text), self._scores.get
        joined = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
        while joined and (best := max(joined)) > -np.inf:
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` as they are (``left`` may be empty)."""
        if left and left + right in self._scores:
            return False
        if len(self._apart) >= CACHED_PAIRS:
            self._apart.clear()
        known = self._apart[left, right] = self._merged(left + right) == ([left, right] if left else [right])
        return known

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return [self._best_path(word) for word in words]

    def _best_path(self, word: str) -> list[int]:
        size, scores, merges, apart = len(word), self._scores, self._merges, self._apart
        best = [-np.inf] * (size + 1)
        best[0] = 0.0
        back: list[tuple[int, int, str]] = [(0, 0, "")] * (size + 1)  # start, id and text of the last piece
        ending: list[list[tuple[int, str, int, float]]] = [[] for _ in word]
        for end, piece in self._automaton.iter(word):
            ending[end].append(piece)
        for end, pieces in enumerate(ending, 1):
            for i, piece, length, score in pieces:
                start = end - length
                total = best[start] + score
                if total > best[end]:
                    if merges:
                        pair = back[start][2], piece
                        if not (apart[pair] if pair in apart else self._stay_apart(*pair)):
                            continue
                    best[end], back[end] = total, (start, i, piece)
                    if merges:
                        break  # merging knows one way to each position
            if word[end - 1] not in scores and best[end - 1] + self._unknown_score > best[end]:
                best[end], back[end] = best[end - 1] + self._unknown_score, (end - 1, self._unknown, "")
        ids: list[int] = []
        end = size
        while end:
            start, i, _ = back[end]
            if i != self._unknown:
                ids.append(i)
            elif self._bytes:
                ids += [self._bytes[b] for b in reversed(word[start:end].encode())]
            elif not ids or ids[-1] != i:
                ids.append(i)
            end = start
        return ids[::-1]


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "piece_ids", check_col: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of each whole text in ``ids_col``, which replaces a column of that name.

    A null or empty text gives an empty list.  ``check_col`` names a column that
    tells whether decoding the ids gives the text back.  ``model_path`` must be
    readable on every executor.
    """

    @F.pandas_udf("ids array<int>, same boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = load_model(model_path)
        for texts in batches:
            ids = [model.encode(t).astype("int32") if t else np.empty(0, "int32") for t in texts]
            same = [not check_col or model.decode(i) == (t or "") for i, t in zip(ids, texts, strict=True)]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "same": same})

    # Called so, Spark does not encode again for every use of the result.
    encoded = docs.withColumn("_encoded", encode.asNondeterministic()(F.col(text_col)))
    made = {ids_col: F.col("_encoded.ids")} | ({check_col: F.col("_encoded.same")} if check_col else {})
    return encoded.withColumns(made).drop("_encoded")


def decode_ids(docs: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each list of piece ids in ``text_col``; a null list gives a null text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model(model_path)
        for lists in batches:
            yield pd.Series([None if ids is None else model.decode(ids) for ids in lists], dtype=object)

    return docs.withColumn(text_col, decode(F.col(ids_col)))
