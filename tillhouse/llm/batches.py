"""Arrow batches of texts as NumPy arrays, for the operators that cut and hash texts inside their tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from string import ascii_letters, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, whose arrays stay in the processor's cache.
SLICE_BYTES = 1 << 19

_LOWERCASE_TABLE = bytes(range(256)).lower()
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_classes(*classes: bytes) -> bytes:
    """A translation table that gives the bytes of the nth class the value n, from 1, and all others 0."""
    numbers = {
        byte: number for number, members in enumerate(classes, 1) for byte in members
    }
    return bytes(numbers.get(byte, 0) for byte in range(256))


_WORD_BYTES = (ascii_letters + digits).encode() + bytes(range(128, 256))
WORD_CLASSES = byte_classes(_WORD_BYTES)
WORD_AND_PUNCTUATION_CLASSES = byte_classes(_WORD_BYTES, punctuation.encode())


class Tokens(NamedTuple):
    """Byte ranges of `Texts` in ascending order, and the number of the text that holds each."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class TextBatch:
    """Texts laid end to end as bytes. Text i is `data[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, data: bytes, offsets: np.ndarray) -> None:
        self.data = data
        self.offsets = offsets

    @classmethod
    def joining(cls, texts: list[bytes]) -> TextBatch:
        """Lay out a list of byte strings."""
        return cls(b"".join(texts), np.cumsum([0, *map(len, texts)]))

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Lay out a string or binary column without nulls."""
        return cls.joining(column.cast(pa.large_binary()).to_pylist())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> TextBatch:
        """The texts with A to Z in lower case."""
        return type(self)(self.data.translate(_LOWERCASE_TABLE), self.offsets)

    def classify(self, classes: bytes) -> np.ndarray:
        """The class of every byte under a table from `byte_classes`."""
        return np.frombuffer(self.data.translate(classes), np.uint8)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each of some ascending byte positions."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def tokens(self, classes: bytes) -> Tokens:
        """The longest runs of bytes of one class, other than class 0, within each text."""
        kinds = self.classify(classes)
        is_edge = np.ones(len(kinds) + 1, bool)
        is_edge[1:-1] = kinds[1:] != kinds[:-1]
        is_edge[self.offsets] = True
        edges = np.flatnonzero(is_edge)
        runs = np.flatnonzero(kinds[edges[:-1]])
        starts = edges[runs]
        return Tokens(starts, edges[runs + 1], self.owners(starts))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A signed 64-bit hash of each non-empty byte range, summed over its lanes of eight bytes."""
        lanes = sliding_uint64_view(self.data)
        sizes = ends - starts
        hashes = mix64(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        longer = np.flatnonzero(sizes > 8)
        member, step = enumerate_runs((sizes[longer] - 1) // 8)
        member, skipped = longer[member], 8 * (step + 1)
        lane = (
            lanes[starts[member] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(sizes[member] - skipped, 8)]
        )
        np.add.at(hashes, member, mix64(mix64(lane) + skipped.view(np.uint64)))
        return hashes.view(np.int64)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """For every position, the eight bytes that start there as one integer; zeros follow the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly, one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these lengths laid end to end: each element's run, and its place in that run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - (np.cumsum(lengths) - lengths)[runs]


def build_list_array(
    owners: np.ndarray, values: pa.Array | np.ndarray, rows: int
) -> pa.ListArray:
    """Gather values into one list for each of `rows` rows, by the ascending row numbers in `owners`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32), values
    )


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column of texts into runs of rows that hold about `limit` bytes, or one longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // limit)) + 1).tolist(), len(texts)]
    return map(slice, cuts, cuts[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Slice batches by the size of their `text` column, and lay out the texts of each slice."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            yield batch[rows], TextBatch.of(batch["text"][rows])
