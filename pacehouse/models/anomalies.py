"""Per-athlete anomaly detection for device faults and vehicle trips that pass the rule-based checks.

Each signal is compared with a leave-one-out baseline of the athlete's activities, so an outlier cannot skew its own
baseline. Baseline values are winsorized to population quantiles so that one fault does not mask another, and
shrunk towards the population so that scores stay reliable for athletes with few activities.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.operators.skew import lookup_join
from pacehouse.scratch import materialize, materialize_lookup
from pacehouse.sources.warehouse import Warehouse

# Signals are log-transformed so that double and half the typical value are equally anomalous.
SIGNALS = {
    "speed": "ln(average_speed)",
    "distance": "ln(distance)",
    "duration": "ln(time)",
    "speed_spike": "ln(maximum_speed) - ln(average_speed)",
    "time_mismatch": "ln(time) + ln(average_speed) - ln(distance)",
    "steepness": "ln(elevation_gain + distance / 1000) - ln(distance)",
}

# Minimum absolute z-score at which an activity is flagged.
ANOMALY_THRESHOLD = 5.0

# Weight of the population prior in an athlete's baseline, as an equivalent number of activities.
_PRIOR_ROWS = 5
# Floor on the standard deviation, so differences of a few percent are not flagged even for very consistent athletes.
_MIN_STDDEV = 0.1


class _SignalQuantiles(NamedTuple):
    """A signal's clipping bounds, its median, and the values one standard deviation below and above the median."""

    low: float = 0.0
    below: float = 0.0
    median: float = 0.0
    above: float = 0.0
    high: float = 0.0


_QUANTILES = _SignalQuantiles(0.02, 0.16, 0.5, 0.84, 0.98)


def activity_anomaly_scores(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score each athlete's activities by the largest absolute z-score across all signals.

    Returns one row per athlete and id with the ``score``, the ``signal`` that produced it, and ``is_anomaly``.
    Score and signal are null if an activity has no usable measurements. Duplicate ids are aggregated by taking
    the maximum of each signal.
    """
    activities = Warehouse(spark, source_dir, warehouse_dir).read("activities")
    signal_aggs = [F.expr(f"max({expr}) AS {name}") for name, expr in SIGNALS.items()]
    signals_df = materialize(activities.groupBy("athlete_id", "id").agg(*signal_aggs))
    quantiles = signals_df.approxQuantile(list(SIGNALS), list(_QUANTILES), 0.002)
    population = {
        name: _SignalQuantiles(*values) for name, values in zip(SIGNALS, quantiles)
    }

    offsets = signals_df.selectExpr(
        "*",
        *(f"{_offset(name, population[name])} AS {name}_offset" for name in SIGNALS),
    )
    moments = [
        F.expr(
            f"struct(count({x}) AS n, sum({x}) AS total, sum({x} * {x}) AS squares) AS {x}s"
        )
        for x in (f"{name}_offset" for name in SIGNALS)
    ]
    z_scores = [
        f"struct({_z_score_sql(name, population[name])} AS score, '{name}' AS signal)"
        for name in SIGNALS
    ]
    return (
        lookup_join(
            offsets,
            materialize_lookup(offsets.groupBy("athlete_id").agg(*moments)),
            ["athlete_id"],
        )
        .selectExpr(
            "athlete_id", "id", f"inline(array(greatest({', '.join(z_scores)})))"
        )
        .withColumn("signal", F.expr("nvl2(score, signal, NULL)"))
        .withColumn(
            "is_anomaly", F.expr(f"coalesce(score >= {ANOMALY_THRESHOLD}, false)")
        )
    )


def _offset(signal: str, quantiles: _SignalQuantiles) -> str:
    """Build SQL that winsorizes the signal and centers it on the population median."""
    return f"nvl2({signal}, least(greatest({signal}, {quantiles.low}D), {quantiles.high}D), NULL) - {quantiles.median}D"


def _z_score_sql(signal: str, quantiles: _SignalQuantiles) -> str:
    """Build SQL for the signal's absolute z-score against the athlete's leave-one-out baseline."""
    offset = f"{signal}_offset"
    moments = f"{signal}_offsets"
    weight = f"({moments}.n - 1 + {_PRIOR_ROWS})"
    mean = f"({moments}.total - {offset}) / {weight}"
    sum_squares = f"{moments}.squares - {offset} * {offset} + {_PRIOR_ROWS * ((quantiles.above - quantiles.below) / 2) ** 2}D"
    variance = (
        f"greatest(({sum_squares}) / {weight} - pow({mean}, 2), {_MIN_STDDEV**2}D)"
    )
    return f"abs({signal} - {quantiles.median}D - {mean}) / sqrt({variance})"
