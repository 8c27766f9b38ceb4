"""Hamming-distance self-join of 64-bit fingerprints, implemented by traversing node pairs of a binary trie.

A node pair represents all fingerprint pairs in its two subtrees. The traversal counts the mismatched bits between
the two paths and prunes a pair as soon as the count exceeds the error budget.

The budget grows with depth. Split the bits into ``k + 1`` blocks. If two fingerprints differ in at most ``k`` bits,
there is a starting block from which the first ``n`` blocks, in cyclic order, always contain fewer than ``n``
mismatches (Qin and Xiao, "Pigeonring", 2018). Each starting block therefore has its own trie, where the budget grows
by one per block after the first. There are no false negatives, and almost all pairs are pruned near the root.

Spark expands the top levels of the tries until each node pair has few enough leaves to finish in a single task.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacehouse.llm.arrays import lengths_to_offsets, run_start_mask
from pacehouse.llm.blocks import rebatch_by_key
from pacehouse.operators.skew import lookup_join
from pacehouse.scratch import materialize

# A node pair is keyed by its trie, its depth, the smaller of its two paths, and the XOR of both paths.
_NODE_PAIR_KEYS = ["trie", "depth", "path", "differing"]

_LEVELS_PER_SHUFFLE = 4
_LEAVES_PER_BLOCK = 10_000
_PAIRS_PER_STEP = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_task_leaves: int
) -> DataFrame:
    """Return edges ``a``, ``b`` spanning the connected components of distinct fingerprints within ``max_distance``.

    A task holds the leaves of one node pair (at most ``max_task_leaves``) or of several small pairs. It emits at
    most one edge per leaf, regardless of how many leaves match each other.
    """
    if not 0 <= max_distance < 32 or max_task_leaves < 2:
        raise ValueError(
            "The distance must lie between 0 and 31, and a task must hold at least two leaves."
        )
    return (
        _leaves_by_node_pair(fingerprints, max_distance, max_task_leaves)
        .withColumn("route", F.xxhash64(*_NODE_PAIR_KEYS))
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            partial(_find_partition_edges, max_distance=max_distance),
            "a bigint, b bigint",
        )
    )


def error_budget(depth: int, max_distance: int) -> int:
    """Return the maximum number of mismatched bits allowed between two paths of length ``depth``."""
    return (depth * (max_distance + 1) - 1) // 64


def _leaves_by_node_pair(
    fingerprints: DataFrame, max_distance: int, max_task_leaves: int
) -> DataFrame:
    """Split node pairs until each fits in a task, and return one row per pair and fingerprint in either subtree."""
    num_tries, completed_dfs = max_distance + 1, []
    rotation = f"int(trie * 64 div {num_tries})"
    rotated = F.expr(
        f"shiftleft(fingerprint, {rotation}) | shiftrightunsigned(fingerprint, 64 - {rotation})"
    )
    exploded_df = fingerprints.selectExpr(
        "*", f"explode(sequence(0, {num_tries - 1})) AS trie", "0L AS differing"
    )
    depth = 64 // num_tries
    leaves = _with_node_pair(depth, exploded_df.withColumn("bits", rotated))
    while True:
        pair_sizes = leaves.groupBy(*_NODE_PAIR_KEYS).agg(
            F.count("*").alias("size"), F.expr("min(side) != max(side) AS two_sided")
        )
        oversized_pairs = materialize(pair_sizes.where(F.col("size") > max_task_leaves))
        if oversized_pairs.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, leaves)
        joined_df = materialize(
            lookup_join(leaves, oversized_pairs, _NODE_PAIR_KEYS, "left")
        )
        completed_dfs.append(joined_df.where("size IS NULL").select(leaves.columns))
        step = min(_LEVELS_PER_SHUFFLE, 64 - depth)
        depth += step
        leaves = _with_node_pair(
            depth,
            joined_df.where("size IS NOT NULL AND (two_sided OR differing = 0)")
            .withColumn("further", F.explode(F.sequence(F.lit(0), F.lit(2**step - 1))))
            .withColumn("differing", F.expr(f"shiftleft(differing, {step}) | further"))
            .where(F.bit_count("differing") <= error_budget(depth, max_distance)),
        )


def _with_node_pair(depth: int, leaves: DataFrame) -> DataFrame:
    path = F.shiftrightunsigned("bits", 64 - depth)
    paired_path = path.bitwiseXOR(F.col("differing"))
    pair_cols = {
        "depth": F.lit(depth),
        "path": F.least(path, paired_path),
        "side": (path > paired_path).cast("byte"),
    }
    return leaves.select("fingerprint", "bits", "trie", "differing").withColumns(
        pair_cols
    )


def _find_partition_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "route", _LEAVES_PER_BLOCK):
        batch = batch.append_column("unsigned", batch["bits"].view(pa.uint64()))
        batch = batch.sort_by(
            [(name, "ascending") for name in (*_NODE_PAIR_KEYS, "side", "unsigned")]
        )
        starts = np.flatnonzero(
            run_start_mask(*(batch[name].to_numpy() for name in _NODE_PAIR_KEYS))
        )
        ends = np.append(starts[1:], batch.num_rows)
        left_ends = ends - np.add.reduceat(
            batch["side"].to_numpy(), starts, dtype=np.int64
        )
        right_starts = np.where(
            batch["differing"].to_numpy()[starts] == 0, starts, left_ends
        )
        root_pairs = np.stack(
            [starts, left_ends, right_starts, ends, np.zeros_like(starts)]
        ).astype(np.int32)

        parent = np.arange(batch.num_rows)
        for a, b in _find_close_leaves(
            batch["unsigned"].to_numpy(), root_pairs, max_distance
        ):
            while not np.array_equal(parent[a], parent[b]):
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while not np.array_equal(parent, parent[parent]):
                    parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(batch.num_rows))
        yield pa.record_batch(
            {
                "a": batch["fingerprint"].take(non_roots),
                "b": batch["fingerprint"].take(parent[non_roots]),
            }
        )


def _find_close_leaves(
    bits: np.ndarray, root_pairs: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the trie from ``root_pairs`` and yield the indices of leaf pairs within ``max_distance``.

    Leaves are sorted, so a node is an index range, and a pair is a column holding two ranges and an error count.
    The traversal is depth-first in bounded batches, which limits memory use even when few pairs are pruned.
    """
    bit_prefix_sums = [
        lengths_to_offsets((bits >> (63 - depth)) & 1 == 1).astype(np.int32)
        for depth in range(64)
    ]
    stack = [
        (
            0,
            root_pairs[
                :, (root_pairs[0] < root_pairs[1]) & (root_pairs[2] < root_pairs[3])
            ],
        )
    ]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        is_match = (a != b) & (np.bitwise_count(bits[a] ^ bits[b]) <= max_distance)
        yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue
        children = _expand_child_pairs(
            pairs[:, ~is_leaf_pair],
            bit_prefix_sums[depth],
            error_budget(depth + 1, max_distance),
        )
        for start in range(0, children.shape[1], _PAIRS_PER_STEP):
            stack.append((depth + 1, children[:, start : start + _PAIRS_PER_STEP]))


def _expand_child_pairs(
    pairs: np.ndarray, prefix_sums: np.ndarray, budget: int
) -> np.ndarray:
    a, a_end, b, b_end, errors = pairs
    a_split = a_end - (prefix_sums[a_end] - prefix_sums[a])
    b_split = b_end - (prefix_sums[b_end] - prefix_sums[b])
    may_differ = errors < budget
    children = np.hstack(
        [
            np.stack([a, a_split, b, b_split, errors]),
            np.stack([a_split, a_end, b_split, b_end, errors]),
            np.stack([a, a_split, b_split, b_end, errors + 1])[:, may_differ],
            # Skip self-pairs, where this would be a symmetric duplicate of the pair above.
            np.stack([a_split, a_end, b, b_split, errors + 1])[
                :, may_differ & (a != b)
            ],
        ]
    )
    return children[:, (children[0] < children[1]) & (children[2] < children[3])]
