"""Restatement reporting: changes to period totals after period close."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.calendar import utc_date
from pacehouse.functions.units import to_decametres, to_kilometres
from pacehouse.operators.flatten import is_complete
from pacehouse.operators.rollup import PERIOD_KEYS, explode_periods
from pacehouse.operators.skew import repartition_unless_skewed
from pacehouse.operators.timeline import Timeline
from pacehouse.sources.warehouse import Warehouse


def period_restatement_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare weekly and monthly run counts and distance at period close with their current values.

    The distance change is split into activities ``added`` after close (such as late uploads), activities
    ``removed`` by a corrected start date, and activities that were ``edited`` but stayed in the period.
    """
    records = (
        Warehouse(spark, source_dir, warehouse_dir)
        .read("raw_activities")
        .where(is_complete())
    )
    max_record = F.max(F.struct("start_date", "distance")).alias("best")
    fetches = (
        repartition_unless_skewed(records, ["id"])
        .groupBy("id", "fetched_at")
        .agg(max_record)
    )
    timeline = Timeline.of(fetches, ["id"], "fetched_at", skewed_like=records)
    # A version is valid from its fetch until the next, so only the close dates of its own periods need checking.
    versions = timeline.neighbour(
        "replaced_on", utc_date("fetched_at"), following=True
    ).rows.select(
        "id",
        "replaced_on",
        utc_date("fetched_at").alias("fetched_on"),
        utc_date("best.start_date").alias("day"),
        to_decametres("best.distance").alias("distance"),
    )
    close_date = (
        "if(granularity = 'Weekly', date_add(period, 7), add_months(period, 1))"
    )
    valid_at_close = f"fetched_on < {close_date} AND (replaced_on IS NULL OR replaced_on >= {close_date})"
    per_activity = (
        explode_periods(versions)
        .where(f"replaced_on IS NULL OR {valid_at_close}")
        .groupBy("id", *PERIOD_KEYS)
        .agg(
            F.expr(f"max(distance) FILTER (WHERE {valid_at_close}) AS at_close"),
            F.expr("max(distance) FILTER (WHERE replaced_on IS NULL) AS latest"),
        )
    )

    def sum_km(alias: str, distance_expr: str) -> Column:
        return to_kilometres(F.expr(f"coalesce(sum({distance_expr}), 0)")).alias(alias)

    return per_activity.groupBy(*PERIOD_KEYS).agg(
        F.count("at_close").alias("runs_at_close"),
        sum_km("km_at_close", "at_close"),
        F.count("latest").alias("runs_now"),
        sum_km("km_now", "latest"),
        sum_km("added_km", "if(at_close IS NULL, latest, 0)"),
        sum_km("removed_km", "if(latest IS NULL, at_close, 0)"),
        sum_km("edited_km", "latest - at_close"),
    )
