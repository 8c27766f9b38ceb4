"""Rank rows by a pair of integers using one distributed sort, as needed in each round of prefix doubling."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacehouse.llm.arrays import run_start_mask
from pacehouse.scratch import materialize_step

# A rank stores the partition id in its high bits and the key's index within the partition in this many low bits.
_POSITION_BITS = 40


def rank_ties(df: DataFrame) -> DataFrame:
    """Keep the rows that share their bigint (``left``, ``right``) key with another row, and assign each key a ``rank``.

    Ranks follow key order but are not consecutive. The sort may split a skewed key across several partitions. Only
    the first and last row of each partition are needed to reconcile ranks across those boundaries.
    """
    sorted_df = (
        df.withColumn("source", F.spark_partition_id())
        .repartitionByRange("left", "right", "source")
        .sortWithinPartitions("left", "right")
        .drop("source")
    )
    schema = StructType(
        df.schema.fields
        + StructType.fromDDL("rank bigint, tied boolean, outer boolean").fields
    )
    ranked = materialize_step(
        df.sparkSession, lambda: sorted_df.mapInArrow(_rank_partition, schema)
    )
    start_ranks = F.lit(
        _partition_start_ranks(
            ranked.where(F.col("outer")).select("rank", "left", "right").collect()
        )
    )
    partition_id = F.shiftright("rank", _POSITION_BITS).cast("int")
    rank = F.when(
        F.col("rank") % (1 << _POSITION_BITS) == 0, start_ranks[partition_id]
    ).otherwise(F.col("rank"))
    is_tied = (
        F.col("tied")
        | (rank != F.col("rank"))
        | (rank == start_ranks[partition_id + 1])
    )
    return ranked.where(is_tied).select(
        *df.drop("left", "right").columns, rank.alias("rank")
    )


def _partition_start_ranks(boundary_rows: list[Row]) -> np.ndarray:
    """Return the rank of each partition's first key at that key's earliest occurrence, followed by a -1 sentinel.

    An empty partition takes the value of the next non-empty partition.
    """
    ranks, rank_by_key = [], {}
    for rank, left, right in sorted(boundary_rows):
        ranks += [rank_by_key.setdefault((left, right), rank)] * (
            (rank >> _POSITION_BITS) + 1 - len(ranks)
        )
    return np.array([*ranks, -1], np.int64)


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank a sorted partition and drop rows with a unique key, except for the partition's first and last rows."""
    # Buffer the last row of each batch until the next batch arrives, since the following row is needed to detect a tie.
    pending = None
    rank = TaskContext.get().partitionId() << _POSITION_BITS
    ties_prev = False
    at_start = True
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        is_new_key = run_start_mask(rows["left"].to_numpy(), rows["right"].to_numpy())
        ranks = rank + np.cumsum(is_new_key) - 1
        is_new_key[0] = not ties_prev
        is_boundary = np.zeros(rows.num_rows - 1, bool)
        is_boundary[:1] = at_start
        yield _build_ranked_batch(
            rows[:-1], ranks[:-1], ~(is_new_key[:-1] & is_new_key[1:]), is_boundary
        )
        pending = rows[-1:]
        rank = ranks[-1]
        ties_prev = not is_new_key[-1]
        at_start = at_start and not len(is_boundary)
    if pending is not None:
        yield _build_ranked_batch(
            pending, np.array([rank]), np.array([ties_prev]), np.array([True])
        )


def _build_ranked_batch(
    rows: pa.RecordBatch,
    ranks: np.ndarray,
    is_tied: np.ndarray,
    is_boundary: np.ndarray,
) -> pa.RecordBatch:
    names = [*rows.column_names, "rank", "tied", "outer"]
    return pa.record_batch(
        [*rows.columns, ranks, is_tied, is_boundary], names=names
    ).filter(is_tied | is_boundary)
