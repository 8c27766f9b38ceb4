"""Skew-aware joins for data in which one key accounts for a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which rules out
the common pattern of joining rows to an aggregate. This module detects hot keys and salts them explicitly.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse import settings
from pacehouse.sizes import estimate_input_bytes, is_small, will_broadcast

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20

# Skip hot key detection up to this size. Duplicates compress so well that even a small file can contain a hot key.
_TRIVIAL_BYTES = 1 << 20


class HotKeys(NamedTuple):
    """A predicate that matches rows with hot keys, and the estimated number of such rows."""

    test: Column
    row_count: float


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all cores for expensive per-row work, if the input may have fewer row groups than cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if estimate_input_bytes(rows) < parallelism * _ROW_GROUP_BYTES
        else rows
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect high-frequency keys that would each fill a shuffle partition. Return None if there are none.

    Frequencies are estimated from a sample. Sampling only affects partitioning: every row is processed,
    and results are the same regardless of which keys are selected.
    """
    if is_small(rows) and estimate_input_bytes(rows) <= _TRIVIAL_BYTES:
        return None
    spark = rows.sparkSession
    fraction = settings.HOT_KEY_SAMPLE_FRACTION.get(spark)
    num_partitions = shuffle_width(spark)
    hash_expr = f"xxhash64({', '.join(keys)})"
    # The rollup adds a grand total row with a null fingerprint, which gives the sample size.
    counts = dict(
        rows.selectExpr(f"{hash_expr} AS fingerprint")
        .sample(fraction=fraction, seed=1)
        .rollup("fingerprint")
        .count()
        .orderBy(F.desc("count"))
        .take(num_partitions + 1)
    )
    avg_partition_rows = counts.pop(None, 0) / num_partitions
    threshold = max(
        settings.HOT_KEY_ROWS.get(spark) * fraction,
        settings.HOT_KEY_LOAD.get(spark) * avg_partition_rows,
    )
    hot_counts = {key: count for key, count in counts.items() if count >= threshold}
    if not hot_counts:
        return None
    return HotKeys(
        F.expr(f"{hash_expr} IN ({', '.join(f'{key}L' for key in hot_counts)})"),
        sum(hot_counts.values()) / fraction,
    )


def repartition_unless_skewed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition large input by ``keys``, so a finer aggregation and a step on those keys can share one shuffle.

    If a key is hot, the input is returned unchanged so the finer aggregation can reduce it first.
    """
    return (
        rows if is_small(rows) or find_hot_keys(rows, keys) else rows.repartition(*keys)
    )


def repartition_by_range(
    rows: DataFrame, order: Sequence[str], at_least: int = 1
) -> DataFrame:
    """Range-partition by ``order``, using at least the shuffle partition count. Even identical rows can be split."""
    num_partitions = max(at_least, shuffle_width(rows.sparkSession))
    with_partition_id = rows.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.repartitionByRange(num_partitions, *order, "_origin").drop(
        "_origin"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has few rows per key (inner, left, semi or anti).

    Rows with a hot key are salted across all shuffle partitions, and their lookup rows are replicated per salt.
    No broadcast hint is used, but Spark still broadcasts the lookup if it is small. If ``rows`` is expensive
    to compute, pass its source table as ``skewed_like`` to detect hot keys there instead.
    """
    source = rows if skewed_like is None else skewed_like
    hot_keys = (
        None
        if is_small(source) or will_broadcast(lookup)
        else find_hot_keys(source, keys)
    )
    if not hot_keys:
        return rows.join(lookup, list(keys), how)
    num_partitions = shuffle_width(rows.sparkSession)
    # Salting by partition id separates even identical rows and, unlike a random salt, is stable across retries.
    salt = F.when(hot_keys.test, F.spark_partition_id() % num_partitions).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(hot_keys.test, num_partitions - 1).otherwise(0))
    )
    salted = rows.withColumn("_salt", salt)
    return salted.join(
        lookup.withColumn("_salt", all_salts), [*keys, "_salt"], how
    ).drop("_salt")
