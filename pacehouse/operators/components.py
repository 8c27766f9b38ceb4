"""Connected components for graphs of any size and diameter.

Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020):
each node is merged into the lowest-hash node it is known to be connected to. Each iteration removes a constant
fraction of the nodes, so even a long chain converges in a logarithmic number of iterations.
In this implementation, each task computes the full components of a bounded edge partition rather than looking
only at direct neighbours, which usually leaves little work for a second iteration.
"""

import sys
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacehouse import settings
from pacehouse.operators.skew import lookup_join
from pacehouse.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` and ``size`` for undirected edges between bigint nodes ``a`` and ``b``.

    Each component is identified by its minimum node id. Nodes that only have self-loops are excluded.
    """
    labels = _resolve_roots(edges, seed=0)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, ["leader"]).drop("leader")


def _resolve_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the root of its component, returned as ``leader``."""
    edges = materialize(
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    num_partitions = max(
        1, ceil(edges.count() / settings.EDGES_PER_TASK.get(edges.sparkSession))
    )
    local_roots = materialize(_find_local_roots(edges, num_partitions, seed))
    if num_partitions == 1:
        return local_roots
    roots = _resolve_roots(_contract_edges(edges, local_roots), seed + 1).selectExpr(
        "node AS leader", "leader AS final"
    )
    joined = lookup_join(local_roots, roots, ["leader"], "left")
    return materialize(joined.selectExpr("node", "coalesce(final, leader) AS leader"))


def _find_local_roots(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    return (
        edges.repartitionByRange(num_partitions, "a", "b")
        .selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
        )
        .mapInArrow(_find_partition_roots, "node bigint, leader bigint")
        .groupBy("node")
        .agg(F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"))
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    contracted = edges
    for endpoint in ("a", "b"):
        joined = lookup_join(
            contracted,
            roots.withColumnRenamed("node", endpoint),
            [endpoint],
            skewed_like=edges,
        )
        contracted = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return contracted


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not arrays:
        return
    endpoints, hashes = np.concatenate(arrays, axis=1).reshape(2, -1)
    # Index nodes in hash order. The hash is collision-free for a single bigint input.
    _, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes, (a, b) = endpoints[first_indices], node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    yield pa.record_batch({"node": nodes, "leader": nodes[root]})
