"""Maintenance jobs that repair and reorganise warehouse tables.

Each rewrite is one atomic commit: readers see the previous version while it runs or if it fails.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.calendar import month_start, seconds_between, utc_date
from pacehouse.operators.dedup import greatest_per_key
from pacehouse.operators.flatten import is_complete, get_latest_versions
from pacehouse.operators.skew import (
    repartition_unless_skewed,
    find_hot_keys,
    repartition_by_range,
    lookup_join,
)
from pacehouse.operators.timeline import SUM, Timeline
from pacehouse.schemas import ACTIVITY_COLUMNS
from pacehouse.scratch import materialize_lookup
from pacehouse.sources.sync_state import parse_watermarks, save_watermarks
from pacehouse.sources.warehouse import Warehouse

# A change to any of these source fields creates a new version of an activity.
TRACKED_FIELDS = (
    "distance",
    "elapsed_time",
    "total_elevation_gain",
    "name",
    "sport_type",
)


def activity_upsert_latest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each activity's latest complete version into the table to propagate source edits.

    Returns the merged table with an ``action`` per row. A source version replaces all existing rows for its id
    and is labelled ``inserted``, ``updated`` or ``unchanged``. Rows without a source version are labelled ``kept``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    table = warehouse.table("activities")
    records = warehouse.read("raw_activities")
    target = table.read()
    row_struct = F.struct(*ACTIVITY_COLUMNS)
    # All target rows for an id equal the source version if and only if both their min and max do.
    row_bounds = target.groupBy("id").agg(
        F.min(row_struct).alias("least"), F.max(row_struct).alias("greatest")
    )
    action = (
        F.when(F.col("least").isNull(), "inserted")
        .when(
            (F.col("least") == row_struct) & (F.col("greatest") == row_struct),
            "unchanged",
        )
        .otherwise("updated")
    )
    upserts = (
        get_latest_versions(records)
        .join(row_bounds, "id", "left")
        .select(*ACTIVITY_COLUMNS, action.alias("action"))
    )
    source_ids = records.where(is_complete()).select("id").distinct()
    target_only_ids = materialize_lookup(
        target.select("id").distinct().join(source_ids, "id", "left_anti")
    )
    target_only_rows = lookup_join(
        target, target_only_ids, ["id"], "left_semi"
    ).withColumn("action", F.lit("kept"))
    return table.replace(upserts.unionByName(target_only_rows))


def activity_table_dedupe(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the activity table by id, keeping the row with the fewest nulls (the greatest row on ties).

    Returns the new table with each id's original row count (``copies``) and distinct row count (``versions``).
    """
    table = Warehouse(spark, source_dir, warehouse_dir).table("activities")
    non_null_count = F.expr(
        " + ".join(f"int(`{name}` IS NOT NULL)" for name in ACTIVITY_COLUMNS)
    )
    versions = (
        repartition_unless_skewed(table.read(), ["id"])
        .groupBy(*ACTIVITY_COLUMNS)
        .count()
        .withColumn("filled", non_null_count)
    )
    deduplicated = greatest_per_key(
        versions, ["id"], ["filled"], copies=F.sum("count"), versions=F.count("*")
    )
    return table.replace(deduplicated.select(*ACTIVITY_COLUMNS, "copies", "versions"))


def activity_table_by_month(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a copy of the activity table partitioned by start month and return a partition manifest."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    activities = warehouse.read("activities").withColumn(
        "month", month_start(utc_date("start_datetime"))
    )
    # If a month is too large for one task, range-partition by time, which also improves data skipping on reads.
    if find_hot_keys(activities, ["month"]):
        activities = repartition_by_range(activities, ["start_datetime", "id"])
    else:
        activities = activities.hint("rebalance", "month")
    partitioned = warehouse.table("activities_by_month").replace(activities)
    return partitioned.groupBy("month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("athlete_id").alias("athletes"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("start_datetime").alias("first_start"),
        F.max("end_datetime").alias("last_end"),
    )


def activity_version_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return each activity's SCD Type 2 history, using the fetch times of changes as validity bounds."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    records = warehouse.read("raw_activities").where("id IS NOT NULL")
    max_tracked = F.max(F.struct(*TRACKED_FIELDS)).alias("tracked")
    snapshots = (
        repartition_unless_skewed(records, ["id"])
        .groupBy("id", "fetched_at")
        .agg(max_tracked)
    )
    versions = (
        Timeline.of(snapshots, ["id"], "fetched_at", skewed_like=records)
        .neighbour("previous", F.col("tracked"))
        .where("NOT tracked <=> previous")
        .running("version", SUM, F.lit(1))
        .neighbour("valid_to", F.col("fetched_at"), following=True)
    )
    history = versions.rows.selectExpr(
        "id",
        "int(version) AS version",
        "fetched_at AS valid_from",
        "valid_to",
        "tracked.*",
    )
    return warehouse.table("activity_versions").replace(history)


def state_mark_repair(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reset each athlete's watermark to their latest end time in the activity table and report the drift.

    A watermark that is ahead of the table skips records permanently, and a missing one blocks the extract.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    state_table = warehouse.keyed_table("sync_states")
    state_watermarks = parse_watermarks(state_table.read()).withColumnRenamed(
        "mark", "state_mark"
    )
    table_watermarks = (
        warehouse.read("activities")
        .groupBy("athlete_id")
        .agg(F.max("end_datetime").alias("table_mark"))
    )
    status_expr = """CASE WHEN state_mark IS NULL THEN 'no_state'
                     WHEN table_mark IS NULL THEN 'no_rows'
                     WHEN state_mark < table_mark THEN 'behind'
                     WHEN state_mark > table_mark THEN 'ahead'
                     ELSE 'equal' END AS status"""
    comparison = state_watermarks.join(table_watermarks, "athlete_id", "full").select(
        "*",
        F.expr(status_expr),
        seconds_between("table_mark", "state_mark").alias("gap_seconds"),
        F.coalesce("table_mark", "state_mark").alias("repaired_mark"),
    )
    report = warehouse.table("mark_repairs").replace(comparison)
    corrections = report.where("NOT repaired_mark <=> state_mark").selectExpr(
        "athlete_id", "repaired_mark AS new_mark"
    )
    save_watermarks(state_table, corrections, forward_only=False)
    return report
