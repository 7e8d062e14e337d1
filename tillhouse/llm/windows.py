"""Fixed-length byte or word windows, encoded as symbol sequences for minimizer sharding and suffix sorting."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import WORD_CLASSES, TextBatch
from tillhouse.llm.minimizers import HashedTextBatch


class ByteSymbols:
    """Texts encoded with one symbol per byte. Text i spans symbols `offsets[i]` to `offsets[i + 1]`."""

    # N-grams of this length rarely repeat by chance.
    RARE_GRAM = 64

    def __init__(self, texts: TextBatch) -> None:
        self._texts, self.offsets = texts, texts.offsets

    def for_sharding(self) -> TextBatch:
        """Return the sequences whose minimizers determine shard assignment."""
        return self._texts

    def codes(self) -> bytes:
        """Return a collision-free integer code for each symbol."""
        return self._texts.data

    def byte_ranges(
        self, start_idx: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol spans to start and end byte offsets in the text buffer."""
        return start_idx, start_idx + lengths


class WordPairSymbols:
    """Texts encoded with one symbol per word bigram, including the separator between the two words.

    Two spans of n words are therefore byte-identical if and only if their n - 1 symbols are equal.
    """

    RARE_GRAM = 10

    def __init__(self, texts: TextBatch) -> None:
        self._texts = texts
        self._words = texts.tokens(WORD_CLASSES)
        starts, ends, doc_idx = self._words
        self._in_one_text = doc_idx[:-1] == doc_idx[1:]
        self._starts, self._ends = (
            starts[:-1][self._in_one_text],
            ends[1:][self._in_one_text],
        )
        self.offsets = np.searchsorted(self._starts, texts.offsets)

    def for_sharding(self) -> HashedTextBatch:
        """Return the sequences whose minimizers determine shard assignment."""
        return HashedTextBatch(
            self._texts.hashes(self._starts, self._ends).view(np.uint64), self.offsets
        )

    def codes(self) -> np.ndarray:
        """Return a collision-free integer code for each symbol. Requires at least one symbol."""
        boundaries = np.column_stack([self._words.starts, self._words.ends]).ravel()
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self._texts.data)]
        segment_codes = _dictionary_encode(
            pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        )
        words = segment_codes[::2]
        separators = segment_codes[1::2]
        return _dictionary_encode(
            _dictionary_encode(words[:-1] << 32 | separators) << 32 | words[1:]
        )[self._in_one_text]

    def byte_ranges(
        self, start_idx: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert symbol spans to start and end byte offsets in the text buffer."""
        return self._starts[start_idx], self._ends[start_idx + lengths - 1]


class Windows(NamedTuple):
    """Sliding windows of `length` symbols of one type within a single text."""

    symbols: type[ByteSymbols | WordPairSymbols]
    length: int

    @classmethod
    def of_bytes(cls, count: int) -> Windows:
        """Define windows of `count` bytes."""
        return cls(ByteSymbols, count)

    @classmethod
    def of_words(cls, count: int) -> Windows:
        """Define windows of `count` words (at least two), from the start of the first to the end of the last."""
        return cls(WordPairSymbols, count - 1)


def _dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
