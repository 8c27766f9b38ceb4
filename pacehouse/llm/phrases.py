"""Select the sparse set of suffixes that must be sorted to find all long repeats in a text.

A *trigger* is a short fixed-length string whose central n-gram hash is a local minimum. This depends only on the
string's own bytes, so every occurrence of a substring has triggers at the same relative offsets. A *phrase* extends
from the start of one trigger to the end of the next. Two phrase sequences are therefore equal if and only if their
bytes are equal, as in prefix-free parsing (Boucher et al., 2019).

A *window* is a substring of the minimum repeat length. It is assigned to the first trigger it contains. Text with a
short period has no triggers, which keeps it from inflating the sort input. Its windows are called *unanchored*.

A *passage* is a fixed number of whole words, including the whitespace between them, that is shorter than a window.
It is also assigned to the first trigger it contains, provided that it contains that trigger's entire phrase.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from pacehouse.llm.arrays import (
    RaggedArray,
    run_start_mask,
    iter_byte_slices,
    sliding_min,
    expand_counts,
    window_starts,
)
from pacehouse.llm.blocks import Columns
from pacehouse.llm.spans import mask_to_runs

# One row per trigger or per run of unanchored windows. The row's windows start from ``start - lead`` to ``start``.
# ``trigger`` and ``phrase`` are hashes that together identify the ``length`` bytes at ``start``. All of the row's
# windows contain its first ``2 ** level`` phrases; ``level`` is -1 if not even one fits, and null if there is no window.
# The row's passages cover the ``passage_size`` bytes at ``start - passage_lead``. A passage that contains no phrase
# gets its own row with a null ``length``, in which the two hashes identify the passage itself.
SUFFIX_SCHEMA = (
    "start int, lead smallint, level tinyint, length int, trigger bigint, phrase bigint, "
    "passage_lead smallint, passage_size int"
)

_GRAM_BYTES = 8
_UNANCHORED_WINDOWS_PER_ROW = 256


@dataclass(frozen=True)
class PhraseParser:
    window: int
    passage_words: int | None = None

    def __post_init__(self):
        if not 16 <= self.window < 2**15:
            raise ValueError(
                "The least length of a repeat must lie between 16 and 32,767 bytes."
            )
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("A passage must have at least one word.")

    @property
    def radius(self) -> int:
        """The local-minimum radius. Triggers are more than this far apart, and about twice as far on average."""
        return self.window // 16

    @property
    def trigger_bytes(self) -> int:
        return 4 * self.radius + _GRAM_BYTES

    def suffixes(self, block: pa.RecordBatch) -> Columns:
        """Build the ``SUFFIX_SCHEMA`` rows for a block of texts."""
        texts = RaggedArray.from_bytes(block["text"])
        rows, starts = self._triggers(texts)
        passage_cols, unanchored_passages = self._assigned_passages(texts, starts)
        parts = [
            self._anchored(texts, rows, starts, passage_cols),
            self._bare(texts, rows, starts),
            unanchored_passages,
        ]
        table = pa.concat_tables(parts, promote_options="default")
        return {name: table[name].combine_chunks() for name in table.column_names}

    def windows(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's row index and its start and end offsets within the block."""
        rows, starts = window_starts(texts.offsets, self.window)
        return rows, starts, starts + self.window

    def passages(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's row index and its start and end offsets within the block."""
        if self.passage_words is None:
            return (np.zeros(0, np.int64),) * 3
        in_word = (texts.values != 0x20) & (
            (texts.values < 0x09) | (texts.values > 0x0D)
        )
        word_starts, word_ends = mask_to_runs(in_word, texts.offsets)
        rows, first_words = window_starts(
            np.searchsorted(word_starts, texts.offsets), self.passage_words
        )
        starts = word_starts[first_words]
        ends = word_ends[first_words + self.passage_words - 1]
        is_short = ends - starts < self.window
        return rows[is_short], starts[is_short], ends[is_short]

    def _triggers(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each trigger's row index and its start offset within the block."""
        ngram_count = max(len(texts.values) - _GRAM_BYTES + 1, 0)
        ngrams = np.ndarray(ngram_count, "<u8", texts.values, strides=(1,))
        hashes = (((ngrams + 1) * 0x9E3779B97F4A7C15) >> 48).astype(np.uint16)
        is_repeated = np.zeros(ngram_count, bool)
        for distance in range(1, self.radius + 1):
            is_equal = hashes[distance:] == hashes[:-distance]
            is_repeated[distance:] |= is_equal
            is_repeated[:-distance] |= is_equal
        hashes[is_repeated] = 0xFFFF
        center_hashes = hashes[self.radius : -self.radius]
        is_local_min = (center_hashes == sliding_min(hashes, 2 * self.radius + 1)) & (
            center_hashes < 0xFFFF
        )
        starts = np.flatnonzero(is_local_min[self.radius :])
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        in_bounds = starts + self.trigger_bytes <= texts.offsets[rows + 1]
        return rows[in_bounds], starts[in_bounds]

    def _assigned_passages(
        self, texts: RaggedArray, trigger_starts: np.ndarray
    ) -> tuple[Columns, pa.Table]:
        """Return the passage span assigned to each trigger, and separate rows for passages that contain no phrase."""
        rows, starts, ends = self.passages(texts)
        trigger_ids = np.searchsorted(trigger_starts, starts)
        phrase_ends = (
            np.append(trigger_starts[1:], [len(texts.values)] * 2) + self.trigger_bytes
        )
        is_unanchored = phrase_ends[trigger_ids] > ends

        anchored_ids = np.flatnonzero(~is_unanchored)
        is_run_start = run_start_mask(trigger_ids[anchored_ids])
        first = anchored_ids[is_run_start]
        last = anchored_ids[np.roll(is_run_start, -1)]
        lead, size = np.zeros((2, len(trigger_starts)), np.int64)
        lead[trigger_ids[first]] = trigger_starts[trigger_ids[first]] - starts[first]
        size[trigger_ids[first]] = ends[last] - starts[first]
        passage_cols = {
            "passage_lead": pa.array(lead, mask=size == 0),
            "passage_size": pa.array(size, mask=size == 0),
        }

        rows = rows[is_unanchored]
        starts = starts[is_unanchored]
        ends = ends[is_unanchored]
        hash_halves = hash_slices_128(texts.values, starts, ends)
        unanchored_passages = {
            "origin": rows,
            "start": starts - texts.offsets[rows],
            "trigger": hash_halves[::2],
            "phrase": hash_halves[1::2],
            "passage_lead": np.zeros_like(rows),
            "passage_size": ends - starts,
        }
        return passage_cols, pa.table(unanchored_passages)

    def _anchored(
        self,
        texts: RaggedArray,
        rows: np.ndarray,
        starts: np.ndarray,
        passage_cols: Columns,
    ) -> pa.Table:
        is_first_in_text = run_start_mask(rows)
        ends = starts + self.trigger_bytes
        is_last_in_text = np.roll(is_first_in_text, -1)
        min_starts = np.where(
            is_first_in_text, texts.offsets[rows], np.roll(starts, 1) + 1
        )
        first_window = np.maximum(min_starts, ends - self.window)
        has_window = first_window + self.window <= texts.offsets[rows + 1]
        n_phrases = (
            np.searchsorted(ends, first_window + self.window, "right")
            - 1
            - np.arange(len(starts))
        )
        phrase_ends = np.where(is_last_in_text, ends, np.roll(ends, -1))
        columns = {
            "origin": rows,
            "start": starts - texts.offsets[rows],
            "lead": starts - first_window,
            "level": pa.array(
                np.frexp(n_phrases)[1].astype(np.int64) - 1, mask=~has_window
            ),
            "length": phrase_ends - starts,
            "trigger": _hash_slices_64(texts.values, starts, ends),
            "phrase": pa.array(
                _hash_slices_64(texts.values, starts, phrase_ends), mask=is_last_in_text
            ),
        }
        return pa.table(columns | passage_cols).filter(has_window | ~is_last_in_text)

    def _bare(
        self, texts: RaggedArray, rows: np.ndarray, starts: np.ndarray
    ) -> pa.Table:
        # A run of unanchored windows can begin after each trigger and at the start of each text.
        rows = np.concatenate([rows, np.arange(len(texts.lengths))])
        run_first = np.concatenate([starts + 1, texts.offsets[:-1]])
        next_trigger = np.append(starts, len(texts.values))[
            np.searchsorted(starts, run_first)
        ]
        run_last = (
            np.minimum(next_trigger + self.trigger_bytes - 1, texts.offsets[rows + 1])
            - self.window
        )
        run_ids, chunk_ids = expand_counts(
            np.maximum((run_last - run_first) // _UNANCHORED_WINDOWS_PER_ROW + 1, 0)
        )
        first = run_first[run_ids] + chunk_ids * _UNANCHORED_WINDOWS_PER_ROW
        last = np.minimum(first + _UNANCHORED_WINDOWS_PER_ROW - 1, run_last[run_ids])
        start = last - texts.offsets[rows[run_ids]]
        level = np.full(len(run_ids), -1)
        return pa.table(
            {
                "origin": rows[run_ids],
                "start": start,
                "lead": last - first,
                "level": level,
            }
        )


def hash_slices_128(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 128-bit hash of each slice of ``data`` as two consecutive int64 values."""
    return np.fromiter(
        map(xxhash.xxh3_128_digest, iter_byte_slices(data, starts, ends)), "V16"
    ).view(np.int64)


def _hash_slices_64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, iter_byte_slices(data, starts, ends)), np.uint64
    ).view(np.int64)
