"""Prune the scan of a large table to the value ranges relevant to a small batch.

A single min/max range stops pruning effectively as soon as the batch has one late-arriving row. Instead, values are
covered by several ranges, split at the largest gaps. Spark pushes these predicates down to the Parquet scan, which
skips every file, row group and page outside them. The filters only narrow the scan; exact matching still needs a join.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacehouse.sizes import is_small

# Number of smallest values to inspect individually. Ids and timestamps increase, so late-arriving rows sort first.
MIN_VALUES = 2000
MAX_RANGES = 32


def prune_to_batch_ranges(
    stored: DataFrame,
    batch: DataFrame,
    column: str,
    range_predicate: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Return a superset of the ``stored`` rows whose ``column`` value, including null, also occurs in ``batch``.

    Pass ``range_predicate(low, high)`` to override which stored rows are relevant to a range of batch values.
    """
    if is_small(stored):
        return stored
    values = batch.select(column).distinct()
    smallest_values = [row[0] for row in values.orderBy(column).take(MIN_VALUES)]
    predicates = [F.col(column).isNull() if None in smallest_values else F.lit(False)]
    ranges = _covering_ranges([value for value in smallest_values if value is not None])
    if len(smallest_values) == MIN_VALUES:
        ranges[-1] = (ranges[-1][0], values.agg(F.max(column)).first()[0])
    elif all(isinstance(value, str) for value in smallest_values):
        # String values rarely follow file order, but an IN list can also use Parquet dictionary filtering.
        stored = stored.where(F.col(column).isin(smallest_values))
    predicates += [
        (range_predicate or F.col(column).between)(F.lit(low), F.lit(high))
        for low, high in ranges
    ]
    return stored.where(reduce(or_, predicates))


def _covering_ranges(sorted_values: list) -> list[tuple]:
    positions = [
        int.from_bytes(v.encode()[:16].ljust(16, b"\0")) if isinstance(v, str) else v
        for v in sorted_values
    ]
    indices_by_gap = sorted(
        range(1, len(positions)),
        key=lambda i: positions[i] - positions[i - 1],
        reverse=True,
    )
    boundaries = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(sorted_values)]
    return [
        (sorted_values[start], sorted_values[end - 1])
        for start, end in pairwise(boundaries)
        if start < end
    ]
