"""Transform stage: build the marts that aggregate the activity table by calendar period."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.errors import stage
from pacehouse.functions import units
from pacehouse.operators import rollup
from pacehouse.operators.dedup import greatest_per_key
from pacehouse.operators.flatten import sport_label
from pacehouse.operators.rollup import MEASURES, PERIOD_KEYS
from pacehouse.operators.skew import lookup_join
from pacehouse.plans.load import load_files
from pacehouse.schemas import (
    PERIOD_KEY_SCHEMA,
    SUMMARY_SCHEMA,
    SUMMARY_SUMS_SCHEMA,
    build_schema,
)
from pacehouse.sources.tables import FULL, Commit, KeyedTable, Table, WriteTag
from pacehouse.sources.warehouse import Warehouse

STAGING_VIEW = "activity_staging"

_PERIOD_SUMS_SCHEMA = build_schema(PERIOD_KEY_SCHEMA, SUMMARY_SUMS_SCHEMA)

# A mart's commits are tagged with the version of the activity table that they reflect.
_MART_SOURCE = "activities"


def summary_mart_rebuild(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the mart of distance, elevation gain, count and pace per week (Sunday start) and month."""
    return rebuild_summary_mart(Warehouse(spark, source_dir, warehouse_dir))


def activity_staging_view(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register and return the ``activity_staging`` temp view, which exposes the columns used by downstream models."""
    return _define_staging_view(
        Warehouse(spark, source_dir, warehouse_dir).read("activities")
    )


def activity_unit_conversion(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Convert each stored activity to the rounded kilometres, minutes and UTC dates that the marts aggregate."""
    view = rollup.staging_view(
        Warehouse(spark, source_dir, warehouse_dir).read("activities")
    )
    return rollup.row_measures(view, "activity_id").select(
        "activity_id",
        units.to_kilometres(F.col("decametres")).alias("distance_km"),
        (F.col("centiminutes") / units.CENTIMINUTES_PER_MINUTE).alias(
            "elapsed_time_mins"
        ),
        (F.col("climb_decimetres") / units.DECIMETRES_PER_KM).alias(
            "elevation_gain_km"
        ),
        F.col("day").alias("activity_date"),
    )


def weekly_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the summary mart's weekly rows directly from the activity table, without writing them."""
    activities = Warehouse(spark, source_dir, warehouse_dir).read("activities")
    return rollup.summarise(activities, granularities=["Weekly"])


def monthly_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the summary mart's monthly rows directly from the activity table, without writing them."""
    activities = Warehouse(spark, source_dir, warehouse_dir).read("activities")
    return rollup.summarise(activities, granularities=["Monthly"])


def athlete_summary_mart(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the weekly and monthly summary per athlete."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    activities = warehouse.table("activities")
    mart = _compute_athlete_totals(activities.read(), appended=False).select(
        "*", *rollup.summary_columns()
    )
    stored_mart = warehouse.keyed_table("athlete_summary_mart").replace(
        mart, WriteTag(_MART_SOURCE, activities.version)
    )
    return stored_mart.select("athlete_id", *SUMMARY_SCHEMA.names)


def mart_incremental_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the staging files and update only the affected rows of the per-athlete mart.

    The resulting mart matches a full rebuild. Returns the rows of the latest update, with their ``runs_added``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    mart = warehouse.keyed_table("athlete_summary_mart")
    summary_columns = rollup.summary_columns()
    catch_up(
        mart, warehouse.table("activities"), _compute_athlete_totals, summary_columns
    )
    load_files(warehouse, warehouse.read("staged_activities"))
    updated_rows = catch_up(
        mart, warehouse.table("activities"), _compute_athlete_totals, summary_columns
    )
    return updated_rows.select("athlete_id", *SUMMARY_SCHEMA.names, "runs_added")


def sport_summary_mart(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the weekly and monthly summary per sport, so that rides are not counted as fast runs.

    The activity table has no sport column, so each id uses its latest fetched non-null sport, or ``unknown``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    sport_labels = warehouse.read("raw_activities").select(
        "id", "fetched_at", sport_label().alias("sport")
    )
    latest_sports = greatest_per_key(
        sport_labels.where("id IS NOT NULL AND sport IS NOT NULL"),
        ["id"],
        ["fetched_at"],
    )
    enriched = lookup_join(
        warehouse.read("activities"), latest_sports.drop("fetched_at"), ["id"], "left"
    )
    summary = rollup.summarise(enriched.fillna({"sport": "unknown"}), "sport")
    return warehouse.table("sport_summary_mart").replace(summary)


def calendar_rollup_mart(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return daily, quarterly, yearly and all-time summaries with exact active athlete counts."""
    activities = Warehouse(spark, source_dir, warehouse_dir).read("activities")
    measures = rollup.row_measures(activities, "athlete_id")
    athlete_totals = rollup.period_totals(
        measures, "athlete_id", granularities=["Daily", "Quarterly", "Yearly", "All"]
    )
    totals = athlete_totals.groupBy(*PERIOD_KEYS).agg(
        *rollup.sums(*MEASURES), F.count("*").alias("active_athletes")
    )
    return totals.select(*PERIOD_KEYS, *rollup.summary_columns(), "active_athletes")


@stage("transform")
def rebuild_summary_mart(warehouse: Warehouse) -> DataFrame:
    """Rebuild the summary mart from the full activity table. The previous version stays readable until the commit."""
    activities = warehouse.table("activities")
    version = activities.version
    return _replace_summary_mart(
        warehouse, rollup.summary_sums(_define_staging_view(activities.read())), version
    )


@stage("transform")
def refresh_summary_mart(warehouse: Warehouse) -> None:
    """Refresh the summary mart if the activity table has changed, reading only the appended rows if possible."""
    activities = warehouse.table("activities")
    existing_sums = warehouse.table("summary_mart", _PERIOD_SUMS_SCHEMA)
    append_commits = _get_appends_since_build(existing_sums, activities)
    if append_commits is None:
        rebuild_summary_mart(warehouse)
    elif append_commits:
        partial_sums = existing_sums.read().unionByName(
            rollup.summary_sums(activities.read_commits(append_commits))
        )
        _replace_summary_mart(
            warehouse,
            partial_sums.groupBy(*PERIOD_KEYS).agg(*rollup.sums(*MEASURES)),
            append_commits[-1].version,
        )


@stage("transform")
def catch_up(
    totals: KeyedTable,
    activities: Table,
    add_up: Callable[[DataFrame, bool], DataFrame],
    derived: Sequence[Column] = (),
) -> DataFrame:
    """Refresh an aggregate table from the activity table and return the rows of its latest update.

    ``add_up(df, appended)`` sums activity rows by the table's keys. It receives only the rows appended since
    the last call, unless the aggregates have never been built or the activity table has been rewritten.
    """
    append_commits = _get_appends_since_build(totals, activities)
    tag = WriteTag(_MART_SOURCE, activities.version)
    if append_commits is None:
        return totals.replace(
            add_up(activities.read(), False).select("*", *derived), tag
        )
    return totals.accumulate(
        add_up(activities.read_commits(append_commits), True), tag, derived
    )


def _get_appends_since_build(totals: Table, activities: Table) -> list[Commit] | None:
    """Return appends not yet applied to ``totals``, or None if it was never built or ``activities`` was rewritten."""
    source_version = totals.last_step(_MART_SOURCE)
    if source_version is None:
        return None
    commits = activities.live_commits(after_version=source_version)
    return None if any(commit.kind == FULL for commit in commits) else commits


def _replace_summary_mart(
    warehouse: Warehouse, sums: DataFrame, activities_version: int
) -> DataFrame:
    """Overwrite the summary mart, storing ``sums`` alongside the published columns for incremental refreshes."""
    mart = sums.select(*PERIOD_KEYS, *rollup.summary_columns(), *MEASURES)
    return (
        warehouse.table("summary_mart")
        .replace(mart, WriteTag(_MART_SOURCE, activities_version))
        .drop(*MEASURES)
    )


def _define_staging_view(activities: DataFrame) -> DataFrame:
    view = rollup.staging_view(activities)
    view.createOrReplaceTempView(STAGING_VIEW)
    return view


def _compute_athlete_totals(activities: DataFrame, appended: bool) -> DataFrame:
    totals = rollup.period_totals(
        rollup.row_measures(activities, "athlete_id"), "athlete_id"
    )
    return totals.withColumn("runs_added", F.col("runs")) if appended else totals
