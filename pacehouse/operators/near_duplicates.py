"""Find edges between recordings with similar start times and distances, without an all-pairs comparison.

Recordings are bucketed into a grid of time slots and logarithmic distance bands, each sized to its tolerance.
All recordings in a cell match each other, so they are connected to a single hub. Adjacent cells need only one
edge, which a recording finds by looking up the shortest recording within its time window in each of them.
This yields the same connected components as all matching pairs would, with a linear number of edges.
"""

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacehouse.functions.calendar import MICROS_PER_SECOND
from pacehouse.operators.skew import lookup_join
from pacehouse.operators.timeline import min_at_or_after
from pacehouse.scratch import materialize, materialize_lookup

_CELL_KEYS = ("athlete_id", "slot", "band")

# Safety margin that protects band boundaries from rounding errors in logarithms.
_BAND_MARGIN = 1e-6
# Allows distances that differ by exactly the tolerance to match despite floating-point error.
_FLOAT_EPSILON = 1e-12


def find_duplicate_edges(
    activities: DataFrame, seconds: int, tolerance: float
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the ids of matching recordings.

    Recordings match if they belong to the same athlete, start at most ``seconds`` apart, and have positive
    distances that differ by at most ``tolerance`` times the larger one.
    """
    slot_micros = seconds * MICROS_PER_SECOND
    log_tolerance = -log(1 - tolerance)
    band_width = log_tolerance * (1 - _BAND_MARGIN)
    recordings = activities.where("start_datetime IS NOT NULL AND distance > 0").select(
        "athlete_id",
        "id",
        "distance",
        F.expr(f"pmod(unix_micros(start_datetime), {slot_micros}) AS moment"),
        F.expr(f"(unix_micros(start_datetime) - moment) div {slot_micros} AS slot"),
        F.floor(F.ln("distance") / band_width).alias("band"),
        F.floor(
            (F.ln("distance") + log_tolerance * (1 + _BAND_MARGIN)) / band_width
        ).alias("top_band"),
    )
    candidates = materialize(_drop_isolated_recordings(recordings))
    return _edges_within_cells(candidates).unionByName(
        _edges_across_cells(candidates, tolerance)
    )


def _drop_isolated_recordings(recordings: DataFrame) -> DataFrame:
    """Drop recordings with no other id in the same or an adjacent slot. This filters out most of the input."""
    shared_slots = (
        recordings.selectExpr(
            "athlete_id", "id", "explode(array(slot - 1, slot)) AS first_slot"
        )
        .groupBy("athlete_id", "first_slot")
        .agg(F.expr("min(id) < max(id) AS shared"))
        .where("shared")
        .selectExpr("athlete_id", "explode(array(first_slot, first_slot + 1)) AS slot")
    )
    return lookup_join(
        recordings,
        materialize_lookup(shared_slots),
        ["athlete_id", "slot"],
        "left_semi",
    )


def _edges_within_cells(recordings: DataFrame) -> DataFrame:
    hubs = recordings.groupBy(*_CELL_KEYS).agg(F.min("id").alias("a"))
    return lookup_join(recordings, hubs, _CELL_KEYS).selectExpr("a", "id AS b")


def _edges_across_cells(recordings: DataFrame, tolerance: float) -> DataFrame:
    distance_bounds = recordings.groupBy(*_CELL_KEYS, "moment").agg(
        F.min(F.struct("distance", "id")).alias("shortest"),
        F.max(F.struct("distance", "id")).alias("longest"),
        F.max("top_band").alias("top_band"),
    )
    targets = distance_bounds.selectExpr(
        "*", "explode(array(1, -1)) AS direction"
    ).selectExpr(*_CELL_KEYS, "direction", "direction * moment AS position", "shortest")
    # The time window covers the previous slot from the same offset, the entire current slot, and the next slot up
    # to the same offset. Only the current and higher bands are probed; lower bands are covered by their own probes.
    probes = distance_bounds.selectExpr(
        "athlete_id",
        "slot AS own_slot",
        "moment",
        "longest",
        "explode(sequence(band, top_band)) AS band",
    ).selectExpr(
        "athlete_id",
        "band",
        "longest",
        """stack(3, own_slot - 1,  1,  moment,
                    own_slot,      1,  0L,
                    own_slot + 1, -1, -moment) AS (slot, direction, position)""",
    )
    candidate_pairs = min_at_or_after(
        probes, targets, [*_CELL_KEYS, "direction"], "position", "shortest"
    )
    probe_dist = F.col("longest.distance")
    target_dist = F.col("shortest.distance")
    matches = candidate_pairs.where(
        F.abs(probe_dist - target_dist)
        <= F.greatest(probe_dist, target_dist) * (tolerance * (1 + _FLOAT_EPSILON))
    )
    return matches.selectExpr("longest.id AS a", "shortest.id AS b")
