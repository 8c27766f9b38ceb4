"""Estimate DataFrame sizes from query plan statistics, without running a job.

These are the statistics that ``explain("cost")`` prints. They affect the execution strategy, never the results.
"""

from pyspark.sql import DataFrame


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of ``df``'s input files. Inputs of unknown size are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size is within the broadcast threshold, so key skew is not a concern."""
    return estimate_input_bytes(df) <= _get_broadcast_threshold(df)


def will_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would automatically broadcast ``df`` in a join."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return max(
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold(),
        0,
    )
