"""Monitoring reports for ingestion progress, latency and mart refresh triggers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.calendar import (
    SECONDS_PER_DAY,
    add_seconds,
    seconds_between,
    utc_date,
)
from pacehouse.operators.dedup import flag_matches, get_stored_ids
from pacehouse.operators.timeline import SUM, Timeline, asof_join_forward
from pacehouse.sources.audit_log import classify_events, get_completed_loads
from pacehouse.sources.file_notices import is_valid_notification
from pacehouse.sources.warehouse import Warehouse
from pacehouse.sources.webhooks import get_activity_events

# Ingestion funnel stages in order, mapped to the table that shows an activity reached that stage.
_FUNNEL_TABLES = {
    "fetched": "raw_activities",
    "staged": "staged_activities",
    "stored": "activities",
}


def staging_file_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile staging files with their arrival notifications.

    A file is ``loaded`` if all its ids are stored. Otherwise it is ``waiting``, or ``unannounced`` if it has no
    notification to trigger a load. A notification without a matching file is reported as ``missing_file``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    staged = warehouse.read("staged_activities")
    file_stats = (
        flag_matches(
            staged, get_stored_ids(warehouse.read("activities"), staged), "is_stored"
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("file_rows"),
            F.expr("count_if(NOT is_stored) AS unloaded_rows"),
        )
    )
    notifications = (
        warehouse.read("file_events")
        .where(is_valid_notification())
        .groupBy(F.col("name").alias("file_name"))
        .agg(
            F.count_distinct("event_id").alias("notices"),
            F.min("arrived_at").alias("first_notice_at"),
        )
    )
    status_expr = """CASE WHEN file_rows = 0 THEN 'missing_file'
                     WHEN unloaded_rows = 0 THEN 'loaded'
                     WHEN notices = 0 THEN 'unannounced'
                     ELSE 'waiting' END AS status"""
    joined = file_stats.join(notifications, "file_name", "full").fillna(0)
    return joined.selectExpr(
        "file_name",
        status_expr,
        "notices",
        "first_notice_at",
        "file_rows",
        "unloaded_rows",
    )


def ingest_funnel_by_day(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count new activities by create event date and furthest stage reached: lost, fetched, staged or stored."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    create_events = get_activity_events(warehouse.read("webhook_events"), "create")
    # Union the ids from all tables and aggregate once to avoid three joins.
    id_stages = create_events.selectExpr(
        "object_id AS id", "published_at", "0 AS stage"
    )
    for stage, table in enumerate(_FUNNEL_TABLES.values(), start=1):
        id_stages = id_stages.union(
            warehouse.read(table).selectExpr("id", "NULL", f"{stage}")
        )
    progress = id_stages.groupBy("id").agg(
        F.min("published_at").alias("announced_at"), F.max("stage").alias("stage")
    )
    counts = [
        F.count_if(F.col("stage") == stage).alias(name)
        for stage, name in enumerate(["lost", *_FUNNEL_TABLES])
    ]
    return (
        progress.where("announced_at IS NOT NULL")
        .groupBy(utc_date("announced_at").alias("day"))
        .agg(F.count("*").alias("announced"), *reversed(counts))
    )


def ingest_latency_by_day(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report latency from activity end to first fetch, by fetch date, to help size the lookback window.

    Percentiles are exact. They are computed from cumulative counts over each day's distinct latencies, so no
    task has to hold a full day's values in memory.
    """
    records = Warehouse(spark, source_dir, warehouse_dir).read("raw_activities")
    ended_at = add_seconds("start_date", F.col("elapsed_time")).alias("ended_at")
    first_fetches = (
        records.where("id IS NOT NULL AND start_date IS NOT NULL AND elapsed_time > 0")
        .groupBy("id")
        .agg(F.min(F.struct("fetched_at", ended_at)).alias("first"))
        .select("first.*")
    )
    day = utc_date("fetched_at").alias("day")
    latency = seconds_between("ended_at", "fetched_at").alias("latency")
    histogram = first_fetches.groupBy(day, latency).agg(F.count("*").alias("ids"))
    cumulative_counts = (
        Timeline.of(histogram, ["day"], "latency", skewed_like=records.select(day))
        .running("up_to", SUM, F.col("ids"))
        .running("from_here", SUM, F.col("ids"), backwards=True)
        .rows.withColumn("day_ids", F.expr("up_to + from_here - ids"))
    )
    return cumulative_counts.groupBy("day").agg(
        F.sum("ids").alias("arrivals"),
        F.expr(f"sum(if(latency > {SECONDS_PER_DAY}, ids, 0)) AS late_arrivals"),
        F.expr(
            "min(latency) FILTER (WHERE 100 * up_to >= 50 * day_ids) AS p50_seconds"
        ),
        F.expr(
            "min(latency) FILTER (WHERE 100 * up_to >= 95 * day_ids) AS p95_seconds"
        ),
        F.max("latency").alias("max_seconds"),
    )


def mart_refresh_lag(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match each staging file arrival to the next audit event that triggers a mart rebuild, and report the lag."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    arrivals = (
        warehouse.read("file_events")
        .where(is_valid_notification())
        .select("event_id", "arrived_at")
        .distinct()
    )
    loads = get_completed_loads(warehouse.read("audit_events"))
    triggers = loads.groupBy(F.col("logged_at").alias("triggered_at")).agg(
        F.min("event_id").alias("trigger_event_id")
    )
    return asof_join_forward(
        arrivals, triggers, [], F.col("arrived_at"), "triggered_at"
    ).select(
        "event_id",
        "arrived_at",
        "trigger_event_id",
        "triggered_at",
        seconds_between("arrived_at", "triggered_at").alias("lag_seconds"),
    )


def refresh_trigger_audit(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count daily mart rebuild triggers in the audit log, broken down by failed, unrelated and useful loads."""
    events = classify_events(
        Warehouse(spark, source_dir, warehouse_dir).read("audit_events")
    )
    distinct_events = events.select(
        "event_id",
        utc_date("logged_at").alias("day"),
        "is_load",
        "failed",
        F.expr("table_id <=> 'activities' AS of_activities"),
    ).distinct()
    return distinct_events.groupBy("day").agg(
        F.count("*").alias("all_events"),
        F.expr("count_if(is_load) AS triggers"),
        F.expr("count_if(is_load AND failed) AS failed_loads"),
        F.expr(
            "count_if(is_load AND NOT failed AND NOT of_activities) AS other_table_loads"
        ),
        F.expr("count_if(is_load AND NOT failed AND of_activities) AS useful_loads"),
    )
