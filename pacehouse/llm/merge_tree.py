"""Apply BPE merges using a segment tree over the ranks of adjacent symbol pairs.

Leaf ``i`` of a piece's tree stores the rank of the pair starting at symbol ``i``, with ``i`` packed into the low
bits. Each internal node stores the minimum of its children, so the root identifies the leftmost lowest-ranked pair.
A merge updates three leaves, each in O(log n), and merging stops when the root holds no mergeable pair.
"""

from functools import cached_property

import numpy as np
import pandas as pd

from pacehouse.llm.arrays import RaggedArray

# Marks symbols that were merged into their left neighbor, as well as the padding after a piece.
_TOMBSTONE = -1

# Trees of equal size are batched and vectorized with NumPy. Below this batch size, plain Python is faster.
_MIN_VECTORIZED_BATCH = 24
_LEAVES_PER_FOREST = 1 << 16


class Merges:
    """A BPE merge table, built from rows of (left id, right id, merged id) in rank order."""

    def __init__(self, table: np.ndarray):
        self.keys = _pair_keys(table[:, 0], table[:, 1])
        self.results = table[:, 2]
        self.no_rank = len(table)

    def apply(self, pieces: RaggedArray) -> RaggedArray:
        """Merge the symbols within each piece until no mergeable pair is left."""
        symbols = pieces.values.copy()
        lengths = pieces.lengths
        # Each tree has at least one padding leaf, which acts as a sentinel neighbor for the first and last symbols.
        heights = np.frexp(lengths)[1]
        for height in np.unique(heights[lengths > 1]).tolist():
            piece_ids = np.flatnonzero(heights == height)
            positions = np.arange(1 << height)
            n_batches = min(
                len(piece_ids), (len(piece_ids) << height) // _LEAVES_PER_FOREST + 1
            )
            for batch in np.array_split(piece_ids, n_batches):
                is_symbol = positions < lengths[batch, None]
                indices = (pieces.offsets[batch, None] + positions)[is_symbol]
                padded = np.full(is_symbol.shape, _TOMBSTONE, np.int64)
                padded[is_symbol] = symbols[indices]
                if len(batch) >= _MIN_VECTORIZED_BATCH:
                    self._merge_forest(padded, height)
                else:
                    padded[:] = [self._merge_one(row) for row in padded]
                symbols[indices] = padded[is_symbol]
        return RaggedArray(symbols, pieces.offsets).filter(symbols != _TOMBSTONE)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), range(self.no_rank)))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        ranks = np.full(len(keys), self.no_rank)
        valid_indices = np.flatnonzero(keys >= 0)
        # Missing pairs get index -1, which exceeds every rank when viewed as unsigned and is clamped to ``no_rank``.
        ranks[valid_indices] = np.minimum(
            self._index.get_indexer(keys[valid_indices]).view(np.uintp), self.no_rank
        )
        return ranks

    def _planted(self, padded: np.ndarray) -> np.ndarray:
        """Build one segment tree per row. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``."""
        n_rows, width = padded.shape
        trees = np.zeros((n_rows, 2 * width), np.int64)
        ranks = self._ranks(padded.ravel(), np.roll(padded.ravel(), -1))
        trees[:, width:] = ranks.reshape(n_rows, width) * width + np.arange(width)
        while width > 1:
            children = trees[:, width : 2 * width]
            trees[:, width // 2 : width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            width //= 2
        return trees

    def _merge_forest(self, padded: np.ndarray, height: int) -> None:
        """Merge all rows of ``padded`` in place, applying one merge to each unfinished row per iteration."""
        width = 1 << height
        symbols = padded.ravel()
        nodes = self._planted(padded).ravel()
        indices = np.arange(padded.size).reshape(padded.shape)
        next_idx = np.roll(indices, -1, axis=1).ravel()
        prev_idx = np.roll(indices, 1, axis=1).ravel()
        row_offsets = indices[:, 0]
        while len(
            row_offsets := row_offsets[
                nodes[2 * row_offsets + 1] < self.no_rank * width
            ]
        ):
            roots = nodes[2 * row_offsets + 1]
            left = row_offsets + (roots & (width - 1))
            before, right = prev_idx[left], next_idx[left]
            after = next_idx[right]
            symbols[left], symbols[right] = self.results[roots >> height], _TOMBSTONE
            next_idx[left], prev_idx[after] = after, left

            changed = np.concatenate([before, left, right])
            positions = changed & (width - 1)
            leaves = (
                self._ranks(symbols[changed], symbols[next_idx[changed]]) * width
                + positions
            )
            tree_offsets = 2 * row_offsets
            for node, min_value in zip(
                (positions + width).reshape(3, -1), leaves.reshape(3, -1)
            ):
                nodes[tree_offsets + node] = min_value
                for _ in range(height):
                    np.minimum(
                        min_value, nodes[tree_offsets + (node ^ 1)], out=min_value
                    )
                    node >>= 1
                    nodes[tree_offsets + node] = min_value

    def _merge_one(self, padded: np.ndarray) -> list[int]:
        width = len(padded)
        symbols = padded.tolist()
        nodes = self._planted(padded[None])[0].tolist()
        next_idx = [*range(1, width), 0]
        prev_idx = [width - 1, *range(width - 1)]
        while nodes[1] < self.no_rank * width:
            rank, left = divmod(nodes[1], width)
            before, right = prev_idx[left], next_idx[left]
            after = next_idx[right]
            symbols[left], symbols[right] = int(self.results[rank]), _TOMBSTONE
            next_idx[left], prev_idx[after] = after, left
            for position in (before, left, right):
                key = _pair_keys(symbols[position], symbols[next_idx[position]])
                node = position + width
                min_value = self._rank_of.get(key, self.no_rank) * width + position
                while node and nodes[node] != min_value:
                    nodes[node] = min_value
                    node, min_value = node >> 1, min(min_value, nodes[node ^ 1])
        return symbols


def _pair_keys(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack each pair into an integer key. The key is negative, and so has no rank, if either symbol is a tombstone."""
    return (left << 24) | right
