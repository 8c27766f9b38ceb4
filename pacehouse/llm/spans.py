"""Utilities for spans of bytes or words within a text. Spans are zero-based, half-open intervals."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacehouse.llm.arrays import run_start_mask

SPANS_TYPE = "array<struct<start: int, end: int>>"


def collect_merged_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` intervals and collect them into one ``spans`` array per key."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = F.when(F.col("start") <= max_previous_end, 0).otherwise(1)
    return (
        spans.select(*keys, "start", "end", is_span_start.alias("opens"))
        .withColumn("run", F.sum("opens").over(window_spec))
        .groupBy(*keys, "run")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
        )
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )


def merge_windows(
    rows: np.ndarray, starts: np.ndarray, width: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows and return the rows, starts and ends of the resulting spans.

    Windows must be sorted by row, with both starts and ends in ascending order within each row.
    """
    is_span_start = run_start_mask(rows)
    ends = starts + width
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return rows[is_span_start], starts[is_span_start], ends[np.roll(is_span_start, -1)]


def spans_to_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert per-row ``spans`` to a boolean mask over the flattened values, given the row ``offsets``."""
    rows = pc.list_parent_indices(spans).to_numpy()
    flat_spans = spans.flatten()
    starts = offsets[rows] + flat_spans.field("start").to_numpy()
    ends = np.minimum(
        offsets[rows] + flat_spans.field("end").to_numpy(), offsets[rows + 1]
    )
    mask = np.zeros(offsets[-1], bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        mask[start:end] = True
    return mask


def mask_to_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat start and end indices of each maximal run of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each row's maximal runs of true values as sorted spans. Inverse of ``spans_to_mask``."""
    starts, ends = mask_to_runs(mask, offsets)
    row_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    bounds = [
        pa.array(positions - row_starts, pa.int32()) for positions in (starts, ends)
    ]
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, offsets), pa.int32()),
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
    )
