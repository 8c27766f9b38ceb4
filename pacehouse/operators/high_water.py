"""Compute each athlete's high watermark across a sequence of fetched batches.

A record advances the watermark to its end time if both its start and end are after the watermark. The earlier of
the two is the record's threshold (``gate``). Each step depends on the previous result, which a window function
cannot express. However, the watermark is never below an earlier threshold, so the next step to advance it is the
first one whose threshold exceeds it. Pointer doubling follows these links for all steps at once.

To handle skew, the steps of a hot athlete key are split into blocks and replayed in parallel. Each block is first
reduced to *transitions*, which map any incoming watermark to the block's outgoing watermark. Pointer doubling,
implemented as joins over these transitions, then gives each block's starting watermark.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacehouse.operators.skew import lookup_join
from pacehouse.operators.timeline import (
    BLOCK_COLUMN,
    UNSPLIT_BLOCK_ID,
    split_hot_keys_into_blocks,
    min_at_or_after,
)
from pacehouse.scratch import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel threshold in epoch microseconds, low enough that it never advances a watermark.
_NO_WATERMARK = -(2**62)

_STEP_COLUMNS = ("athlete_id", BLOCK_COLUMN, "batch", "turn", "gate", "target", "mark")


def compute_batch_watermarks(records: DataFrame) -> DataFrame:
    """Return the watermark before each batch as ``mark_before``, per ``athlete_id`` and ``fetched_at``.

    ``records`` must also contain the athlete's initial watermark (``mark``) and each record's ``gate`` and
    ``end_datetime``. A record with a null ``gate`` never advances the watermark.
    """
    steps = records.selectExpr(
        "athlete_id",
        "unix_micros(fetched_at) AS batch",
        f"coalesce(unix_micros(gate), {_NO_WATERMARK}) AS gate",
        f"coalesce(unix_micros(end_datetime), {_NO_WATERMARK}) AS target",
        # Sort each batch by end time descending so that at most one of its records advances the watermark.
        "-target AS turn",
        "unix_micros(mark) AS mark",
    )
    steps = split_hot_keys_into_blocks(steps, ["athlete_id"], ["batch", "turn"])
    if BLOCK_COLUMN in steps.columns:
        is_unsplit = F.col(BLOCK_COLUMN) == UNSPLIT_BLOCK_ID
        watermarks = _replay(steps.where(is_unsplit)).union(
            _replay_blocks(steps.where(~is_unsplit))
        )
    else:
        watermarks = _replay(steps.withColumn(BLOCK_COLUMN, F.lit(UNSPLIT_BLOCK_ID)))
    return watermarks.selectExpr(
        "athlete_id",
        "timestamp_micros(batch) AS fetched_at",
        "timestamp_micros(mark) AS mark_before",
    )


def _replay_blocks(steps: DataFrame) -> DataFrame:
    watermarks = _replay(
        steps.drop("mark").join(
            _block_start_watermarks(steps), ["athlete_id", BLOCK_COLUMN]
        )
    )
    # A batch may span several blocks. Watermarks never decrease, so the minimum is the value before the batch.
    return watermarks.groupBy("athlete_id", "batch").agg(F.min("mark").alias("mark"))


def _block_start_watermarks(steps: DataFrame) -> DataFrame:
    """Return the starting watermark (``mark``) for each athlete and block."""
    schema = f"athlete_id bigint, {BLOCK_COLUMN} int, gate bigint, target bigint"
    join_keys = ["athlete_id", "mark"]
    transitions = materialize(
        steps.groupBy("athlete_id", BLOCK_COLUMN).applyInPandas(
            _compute_block_transitions, schema
        )
    )
    reached = materialize(steps.select(*join_keys).distinct())
    watermarks = (
        reached.union(transitions.select("athlete_id", "target"))
        .distinct()
        .withColumn("gate", F.col("mark") + 1)
    )
    candidates = transitions.selectExpr(
        "athlete_id", "gate", f"struct({BLOCK_COLUMN}, gate, target) AS move"
    )
    advances = materialize(
        min_at_or_after(
            watermarks,
            candidates,
            ["athlete_id"],
            "gate",
            "move",
            skewed_like=transitions,
        )
    )

    jumps = advances.where("move IS NOT NULL").select(*join_keys, "move.target")
    while not jumps.isEmpty():
        reached = materialize(
            reached.union(reached.join(jumps, join_keys).drop("mark"))
        )
        first_hops = jumps.selectExpr("athlete_id", "target AS mark", "mark AS origin")
        jumps = materialize(
            lookup_join(first_hops, jumps, join_keys).selectExpr(
                "athlete_id", "origin AS mark", "target"
            )
        )

    # A watermark is valid up to the block that advances it. The final watermark is open-ended.
    validity = reached.join(advances, join_keys).selectExpr(
        *join_keys, f"coalesce(move.{BLOCK_COLUMN}, {2**31 - 1}) AS until"
    )
    blocks = transitions.selectExpr("athlete_id", f"{BLOCK_COLUMN} AS until").distinct()
    start_watermarks = min_at_or_after(
        blocks, validity, ["athlete_id"], "until", "mark", skewed_like=reached
    )
    return start_watermarks.withColumnRenamed("until", BLOCK_COLUMN)


def _compute_block_transitions(block: pd.DataFrame) -> pd.DataFrame:
    steps = block.sort_values(["batch", "turn"])
    # After a step, the watermark is at least that step's threshold, so only new running maxima matter.
    steps = steps[~steps["gate"].cummax().duplicated()]
    thresholds = steps["gate"].to_numpy()
    targets = steps["target"].to_numpy()
    # For each step, find the next step that advances the watermark, then the last one by pointer doubling.
    next_step = np.searchsorted(thresholds, targets, side="right")
    last_step = np.where(next_step < len(steps), next_step, np.arange(len(steps)))
    while not np.array_equal(last_step, last_step[last_step]):
        last_step = last_step[last_step]
    end_watermarks = targets[last_step]
    transitions = steps[["athlete_id", BLOCK_COLUMN, "gate"]].assign(
        target=end_watermarks
    )
    return transitions[np.append(end_watermarks[:-1] != end_watermarks[1:], True)]


def _replay(steps: DataFrame) -> DataFrame:
    ordered = steps.repartition("athlete_id", BLOCK_COLUMN).sortWithinPartitions(
        "athlete_id", BLOCK_COLUMN, "batch", "turn"
    )
    return ordered.select(*_STEP_COLUMNS).mapInPandas(
        _scan, "athlete_id bigint, batch bigint, mark bigint"
    )


def _scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay a sorted partition frame by frame, prepending the previous frame's last step to carry state forward."""
    carryover = []
    for frame in frames:
        steps = pd.concat([*carryover, frame], ignore_index=True)
        key_changes = (
            np.diff(steps[["athlete_id", BLOCK_COLUMN, "batch"]].to_numpy(), axis=0)
            != 0
        )
        is_block_start, is_batch_start = (
            np.append(True, key_changes[:, :num_keys].any(axis=1))
            for num_keys in (2, 3)
        )
        steps["mark"] = _compute_prior_watermarks(
            *(steps[name].to_numpy() for name in ("gate", "target", "mark")),
            is_block_start,
        )
        yield steps.loc[is_batch_start, ["athlete_id", "batch", "mark"]][
            len(carryover) :
        ]
        carryover = [steps[-1:]]


def _compute_prior_watermarks(
    thresholds: np.ndarray,
    targets: np.ndarray,
    watermarks: np.ndarray,
    is_block_start: np.ndarray,
) -> np.ndarray:
    # Rank the timestamps and offset blocks into disjoint, increasing ranges so one binary search covers all blocks.
    timestamps, ranks = np.unique(
        np.concatenate([thresholds, targets, watermarks]), return_inverse=True
    )
    thresholds, targets, watermarks = ranks.reshape(3, -1) + np.cumsum(
        is_block_start
    ) * len(timestamps)
    max_thresholds = np.maximum.accumulate(thresholds)
    block_ends = np.append(np.flatnonzero(is_block_start), len(thresholds))[
        np.cumsum(is_block_start)
    ]

    def find_next_advance(current_watermarks: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(max_thresholds, current_watermarks, side="right")
        return np.where(indices < block_ends, indices, len(thresholds))

    is_advance = np.zeros(len(thresholds) + 1, bool)
    is_advance[-1] = is_advance[find_next_advance(watermarks)[is_block_start]] = True
    jumps = np.append(find_next_advance(targets), len(thresholds))
    while not is_advance[jumps[is_advance]].all():
        is_advance[jumps[is_advance]] = True
        jumps = jumps[jumps]
    prior_targets = np.roll(np.where(is_advance[:-1], targets, 0), 1)
    return timestamps[
        np.maximum.accumulate(np.where(is_block_start, watermarks, prior_targets))
        % len(timestamps)
    ]
