"""NumPy and Arrow helpers for vectorised processing of text batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_bytes(cls, strings: pa.Array, dtype: DTypeLike = np.uint8) -> Self:
        """View the bytes of an Arrow string or binary array as rows of ``dtype``."""
        if not len(strings):
            return cls(np.zeros(0, dtype), np.zeros(1, np.int64))
        strings = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = strings.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_bytes(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def take(self, indices: np.ndarray) -> Self:
        return self.from_bytes(self.to_bytes().take(indices), self.values.dtype)

    def filter(self, mask: np.ndarray) -> Self:
        """Keep the values where ``mask`` is true, preserving the number of rows."""
        return RaggedArray(
            self.values[mask],
            lengths_to_offsets(RaggedArray(mask, self.offsets).sums()),
        )

    def joined(self, group_offsets: np.ndarray) -> Self:
        """Concatenate the rows between consecutive ``group_offsets`` into one row per group."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def ended_with(self, value: int, dtype: DTypeLike) -> Self:
        """Cast to ``dtype`` and append ``value`` to each row."""
        values = np.insert(self.values.astype(dtype), self.offsets[1:], value)
        return RaggedArray(values, self.offsets + np.arange(len(self.offsets)))

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self.offsets) - 1, np.result_type(self.values, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given per-row item ``counts``, return each item's row index and its position within that row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(counts)[row_indices],
    )


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and flat start index of every sliding window of ``width`` values that fits in a row."""
    row_indices, positions = expand_counts(np.maximum(np.diff(offsets) - width + 1, 0))
    return row_indices, offsets[row_indices] + positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first entry and wherever any column differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, in O(log width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    return map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))


def prepend_space(words: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(words, 0, 0, b" ")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, positions: Sequence[int]) -> np.ndarray:
    """For each start index, combine the ``hashes`` at the ascending relative ``positions`` into one n-gram hash."""
    count = max(len(hashes) - positions[-1], 0)
    combined = np.zeros(count, np.uint64)
    for position, multiplier in zip(
        positions, splitmix64(np.array(positions, np.uint64) + 1) | 1
    ):
        combined += hashes[position : position + count] * multiplier
    return combined


@dataclass(frozen=True)
class EncodedWords:
    """Texts split on ASCII whitespace and dictionary-encoded: ``codes`` index into the ``distinct`` words."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        lists = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        words = lists.flatten().view(pa.large_binary())
        is_word = pc.binary_length(words).to_numpy() > 0
        coded = words.filter(is_word).dictionary_encode()
        return cls(
            coded.dictionary,
            coded.indices.to_numpy(),
            lengths_to_offsets(is_word)[lists.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct.to_pylist()), np.uint64
        )[self.codes]

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the words in each ``[start, end)`` range, joined by single spaces."""
        spaced = RaggedArray.from_bytes(prepend_space(self.distinct).take(self.codes))
        return iter_byte_slices(
            spaced.values, spaced.offsets[starts] + 1, spaced.offsets[ends]
        )
