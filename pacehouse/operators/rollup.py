"""The summary model: aggregate activities into distance, elevation gain, count and pace per calendar period.

Every step uses additive measures, so totals built from daily aggregates, or from a previous total and an
increment, match those built from individual rows. Pace is a ratio, so it is derived last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacehouse.functions import units
from pacehouse.functions.calendar import month_start, utc_date, week_start

MEASURES = ("decametres", "climb_decimetres", "centiminutes", "runs")
PERIOD_KEYS = ("period", "granularity")
WEEKS_AND_MONTHS = ("Weekly", "Monthly")

_PERIOD_START = {
    "Daily": F.col,
    "Weekly": week_start,
    "Monthly": month_start,
    "Quarterly": lambda day: F.trunc(day, "quarter"),
    "Yearly": lambda day: F.trunc(day, "year"),
    "All": lambda day: F.lit(None).cast("date"),
}


def staging_view(activities: DataFrame) -> DataFrame:
    """Select the activity columns used by downstream models."""
    return activities.selectExpr(
        "id AS activity_id",
        "distance",
        "time",
        "elevation_gain",
        "average_speed",
        "start_datetime",
    )


def row_measures(activities: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each row's UTC ``day`` and its rounded, additive ``MEASURES``."""
    return activities.select(
        *passthrough_cols,
        utc_date("start_datetime").alias("day"),
        units.to_decametres("distance").alias("decametres"),
        units.to_decimetres("elevation_gain").alias("climb_decimetres"),
        units.to_centiminutes("time").alias("centiminutes"),
        F.expr("1L AS runs"),
    )


def sums(*measures: str) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in measures]


def daily_distance(activities: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``runs`` and ``decametres`` by ``keys`` and UTC ``day``, treating a null distance as 0."""
    return _distance_totals(activities, *keys, utc_date("start_datetime").alias("day"))


def weekly_distance(activities: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``runs`` and ``decametres`` by ``keys`` and ``week`` (starting Sunday), treating a null distance as 0."""
    return _distance_totals(
        activities, *keys, week_start(utc_date("start_datetime")).alias("week")
    )


def explode_periods(
    df: DataFrame, granularities: Sequence[str] = WEEKS_AND_MONTHS
) -> DataFrame:
    """Repeat each row once per granularity, adding the ``period`` that contains its ``day``."""
    periods = [
        F.struct(
            _PERIOD_START[name]("day").alias("period"), F.lit(name).alias("granularity")
        )
        for name in granularities
    ]
    return df.select("*", F.inline(F.array(*periods)))


def period_totals(
    measures: DataFrame, *keys: str, granularities: Sequence[str] = WEEKS_AND_MONTHS
) -> DataFrame:
    """Sum the ``MEASURES`` by ``keys`` and period, for all granularities in one scan and one shuffle."""
    return (
        explode_periods(measures, granularities)
        .groupBy(*keys, *PERIOD_KEYS)
        .agg(*sums(*MEASURES))
    )


def summary_columns() -> list[Column]:
    """Return expressions that convert summed ``MEASURES`` to the published summary columns."""
    return [
        units.to_kilometres(F.col("decametres")).alias("total_distance_km"),
        (F.col("climb_decimetres") / units.DECIMETRES_PER_KM).alias(
            "total_elevation_gain_km"
        ),
        F.col("runs").alias("total_runs"),
        units.pace(F.col("centiminutes"), F.col("decametres")).alias(
            "average_pace_mins_per_km"
        ),
    ]


def summary_sums(
    activities: DataFrame, *keys: str, granularities: Sequence[str] = WEEKS_AND_MONTHS
) -> DataFrame:
    """Sum the activity ``MEASURES`` by period and optional low-cardinality ``keys``.

    Rows are pre-aggregated by day, so the calendar arithmetic runs once per day instead of once per row.
    """
    daily_totals = (
        row_measures(activities, *keys).groupBy(*keys, "day").agg(*sums(*MEASURES))
    )
    return period_totals(daily_totals, *keys, granularities=granularities)


def summarise(
    activities: DataFrame, *keys: str, granularities: Sequence[str] = WEEKS_AND_MONTHS
) -> DataFrame:
    """Aggregate activities by ``keys`` and period, and return the published summary columns."""
    return summary_sums(activities, *keys, granularities=granularities).select(
        *keys, *PERIOD_KEYS, *summary_columns()
    )


def _distance_totals(activities: DataFrame, *group_cols: Column | str) -> DataFrame:
    distance = F.coalesce(F.sum(units.to_decametres("distance")), F.lit(0.0))
    return activities.groupBy(*group_cols).agg(
        F.count("*").alias("runs"), distance.alias("decametres")
    )
