"""Skew-aware, time-ordered window functions, and the as-of join and sessionization built on them.

A standard window processes all rows of a key in one task. Here the rows of a hot key are range-partitioned into
blocks. The window is evaluated per block, then merged with the other blocks' partial aggregates from a summary
with one row per block. Without hot keys, this falls back to a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacehouse.operators.skew import HotKeys, find_hot_keys, repartition_by_range
from pacehouse.scratch import materialize

BLOCK_COLUMN = "_block"
UNSPLIT_BLOCK_ID = -1

# A hot key's blocks stay near or below this size even if the session has too few shuffle partitions.
_MAX_ROWS_PER_BLOCK = 2_000_000


class MergeableAggregate(NamedTuple):
    """An aggregate function and a null-safe function that merges two of its partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


MAX = MergeableAggregate(F.max, F.greatest)
MIN = MergeableAggregate(F.min, F.least)
SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)


def split_hot_keys_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """If any key is hot, add ``BLOCK_COLUMN``: an id increasing with ``order``, or ``UNSPLIT_BLOCK_ID`` for other keys.

    Even identical rows may be split across blocks. Without ``keys``, all rows form one group, which is always split.
    """
    source = df if skewed_like is None else skewed_like
    hot_keys = (
        find_hot_keys(source, keys) if keys else HotKeys(F.lit(True), row_count=0)
    )
    if not hot_keys:
        return df
    partitioned = repartition_by_range(
        df.where(hot_keys.test),
        [*keys, *order],
        at_least=ceil(hot_keys.row_count / _MAX_ROWS_PER_BLOCK),
    )
    # Spark resamples range boundaries on every evaluation, so materialize to keep the block ids stable.
    blocks = materialize(partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()))
    return (
        df.where(~hot_keys.test)
        .withColumn(BLOCK_COLUMN, F.lit(UNSPLIT_BLOCK_ID))
        .union(blocks)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows in ascending ``order`` within each non-null key. The order of ties is undefined."""

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        *order: str,
        skewed_like: DataFrame | None = None,
    ) -> Self:
        """Build a timeline. If ``df`` is expensive to compute, pass ``skewed_like`` to detect hot keys there."""
        return cls(
            split_hot_keys_into_blocks(df, keys, order, skewed_like), keys, order
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(BLOCK_COLUMN)

    def where(self, condition: Column | str) -> Self:
        return replace(self, blocked=self.blocked.where(condition))

    def running(
        self,
        name: str,
        agg: MergeableAggregate,
        value: Column,
        inclusive: bool = True,
        backwards: bool = False,
    ) -> Self:
        """Add column ``name`` with the running aggregate of ``value`` per key, in reverse order if ``backwards``."""
        direction = F.desc if backwards else F.asc
        row_window = Window.partitionBy(*self._block).orderBy(
            *map(direction, self.order)
        )
        block_window = Window.partitionBy(*self.keys).orderBy(direction(BLOCK_COLUMN))
        preceding_frame = (Window.unboundedPreceding, -1)
        return self._with_column(
            name,
            in_block=agg.aggregate(value).over(
                row_window if inclusive else row_window.rowsBetween(*preceding_frame)
            ),
            block_total=agg.aggregate(value),
            from_other_blocks=agg.aggregate("_total").over(
                block_window.rowsBetween(*preceding_frame)
            ),
            combine=agg.combine,
        )

    def neighbour(self, name: str, value: Column, following: bool = False) -> Self:
        """Add column ``name`` with the lag (or lead, if ``following``) per key of ``value``, which must be non-null."""
        offset_fn, boundary_agg = (F.lead, F.min_by) if following else (F.lag, F.max_by)
        return self._with_column(
            name,
            in_block=offset_fn(value).over(
                Window.partitionBy(*self._block).orderBy(*self.order)
            ),
            block_total=boundary_agg(value, F.struct(*self.order)),
            from_other_blocks=offset_fn("_total").over(
                Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
            ),
            combine=F.coalesce,
        )

    @property
    def _block(self) -> list[str]:
        return (
            [*self.keys, BLOCK_COLUMN]
            if BLOCK_COLUMN in self.blocked.columns
            else list(self.keys)
        )

    def _with_column(
        self,
        name: str,
        in_block: Column,
        block_total: Column,
        from_other_blocks: Column,
        combine: Callable,
    ) -> Self:
        df = self.blocked.withColumn(name, in_block)
        if BLOCK_COLUMN in self._block:
            block_totals = (
                self.blocked.where(F.col(BLOCK_COLUMN) != UNSPLIT_BLOCK_ID)
                .groupBy(*self._block)
                .agg(block_total.alias("_total"))
            )
            carryover = block_totals.select(
                *self._block, from_other_blocks.alias("_carried")
            )
            combined = combine(F.col(name), F.col("_carried"))
            df = (
                df.join(carryover, self._block, "left")
                .withColumn(name, combined)
                .select(*df.columns)
            )
        return replace(self, blocked=df)


def min_at_or_after(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """For each probe, add the minimum ``value_col`` among targets with the same key at or after its ``position_col``.

    Both sides are unioned into one timeline, which avoids generating probe-target pairs.
    """
    unioned = probes.withColumn("_is_target", F.lit(False)).unionByName(
        targets.withColumn("_is_target", F.lit(True)), allowMissingColumns=True
    )
    timeline = Timeline.of(
        unioned, keys, position_col, "_is_target", skewed_like=skewed_like
    )
    return (
        timeline.running(value_col, MIN, F.col(value_col), backwards=True)
        .rows.where("NOT _is_target")
        .drop("_is_target")
    )


def asof_join_forward(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    asof_time: Column,
    event_time_col: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Forward as-of join: add the columns of the first event with matching ``keys`` at or after ``asof_time``.

    Ties are broken by the events' remaining columns, in ascending order. Rows with no matching event get nulls.
    """
    event_cols = [
        event_time_col,
        *(name for name in events.columns if name not in (*keys, event_time_col)),
    ]
    targets = events.select(
        *keys, F.col(event_time_col).alias("_at"), F.struct(*event_cols).alias("_next")
    )
    joined = min_at_or_after(
        df.withColumn("_at", asof_time), targets, keys, "_at", "_next", skewed_like
    )
    return joined.select(*df.columns, "_next.*")


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: Column
) -> DataFrame:
    """Add ``session_start``, shared by a key's intervals that overlap or are contiguous, directly or transitively."""
    new_session_start = F.expr(f"if({start} <= _covered_until, NULL, {start})")
    timeline = Timeline.of(intervals, keys, start).running(
        "_covered_until", MAX, end, inclusive=False
    )
    return timeline.running("session_start", MAX, new_session_start).rows.drop(
        "_covered_until"
    )
