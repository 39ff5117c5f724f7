"""Token ids of texts, encoding each distinct word once per worker process."""

from __future__ import annotations

import sys
from array import array
from collections.abc import Callable, Iterable

import numpy as np

# Bytes of words and ids that a worker process remembers.
CACHE_BYTES = 256 << 20
# What a dictionary entry takes besides its word and ids.
ENTRY_BYTES = 100


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words it has seen.

    ``split`` cuts a text into words at places no token can cross, so that the
    ids of a text are those of its words in turn.  ``encode_words`` returns the
    ids of several words.  ``simplify`` may name simpler words whose ids make
    up those of a word, so that fewer need encoding.  The memory of words only
    saves time; when it is full, words not seen lately are forgotten.
    """

    def __init__(
        self,
        split: Callable[[str], list[str]],
        encode_words: Callable[[list[str]], Iterable[list[int]]],
        simplify: Callable[[str], tuple[str, ...]] = lambda word: (word,),
        cache_bytes: int = CACHE_BYTES,
    ):
        self._cache_bytes = cache_bytes
        self._split = split
        self._encode_words = encode_words
        self._simplify = simplify
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._held = 0

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers."""
        words = self._split(text)
        ids = list(map(self._known.get, words))
        try:
            found = b"".join(ids)
        except TypeError:  # some words are new
            new = [i for i, known in enumerate(ids) if known is None]
            if self._held > self._cache_bytes // 2:
                self._known, self._older, self._held = {}, self._known, 0
            self._learn({words[i] for i in new})
            for i in new:
                ids[i] = self._known[words[i]]
            found = b"".join(ids)
        return np.frombuffer(found, dtype="u4")

    def _learn(self, words: set[str]) -> None:
        learned = self._remembered(words)
        parts = {word: self._simplify(word) for word in words if word not in learned}
        wanted = {part for some in parts.values() for part in some if part not in self._known and part not in learned}
        learned |= self._remembered(wanted)
        new = [part for part in wanted if part not in learned]
        if new:
            learned |= {part: array("I", ids).tobytes() for part, ids in zip(new, self._encode_words(new), strict=True)}
        self._known |= learned
        joined = {word: b"".join([self._known[part] for part in some]) for word, some in parts.items() if word not in learned}
        self._known |= joined
        for some in (learned, joined):
            self._held += sum(map(sys.getsizeof, some)) + sum(map(sys.getsizeof, some.values())) + ENTRY_BYTES * len(some)

    def _remembered(self, words: set[str]) -> dict[str, bytes]:
        """The ids of those words that were known before the memory was last full."""
        return {word: self._older[word] for word in words & self._older.keys()} if self._older else {}
