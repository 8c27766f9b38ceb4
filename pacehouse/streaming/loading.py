"""Streaming ingestion of staging files.

All available data is loaded in logical order, regardless of how it is split across physical files. The table
is append-only, so a late-arriving file cannot overwrite ids already loaded from a later file. It is still
loaded, and is flagged ``is_late`` in ``delivered_files`` (or, for a notification, in ``notice_outcomes``).

Files and notifications arrive in the source directory, or come from extracts that run on the same warehouse.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.units import to_kilometres
from pacehouse.operators.dedup import get_first_seen_records
from pacehouse.operators.pruning import prune_to_batch_ranges
from pacehouse.operators.rollup import weekly_distance
from pacehouse.operators.skew import lookup_join
from pacehouse.plans.load import append_activities, load_files, load_pending
from pacehouse.plans.transform import (
    catch_up,
    rebuild_summary_mart,
    refresh_summary_mart,
)
from pacehouse.schemas import ACTIVITY_COLUMNS
from pacehouse.scratch import materialize, materialize_lookup
from pacehouse.sources.audit_log import build_completion_events
from pacehouse.sources.file_notices import is_valid_notification
from pacehouse.sources.tables import Table, WriteTag
from pacehouse.sources.warehouse import Warehouse
from pacehouse.streaming import runner

log = logging.getLogger(__name__)


def file_arrival_load_stream(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load staging files in the order their notifications arrive, and return the outcome of each notification.

    The status is ``appended``, ``nothing_new``, ``missing_file``, or ``rejected`` if no file is named. Each
    notification that appends rows logs a completed load in ``audit_events``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    load_on_notices(warehouse, "file_arrival_load")
    return warehouse.read("notice_outcomes").select(
        "event_id", "name", "status", "rows_read", "rows_appended"
    )


def load_on_notices(warehouse: Warehouse, name: str, order: str = "arrived_at") -> None:
    """Run the ``file_arrival_load_stream`` query as ``name``. Pending notifications are applied sorted by ``order``."""
    outcomes_table = warehouse.table("notice_outcomes")

    def load_notified_files(batch_df: DataFrame, tag: WriteTag) -> None:
        unprocessed_df = batch_df.distinct().join(
            prune_to_batch_ranges(outcomes_table.read(), batch_df, "event_id"),
            "event_id",
            "left_anti",
        )
        notifications_df = materialize(
            _with_lateness(unprocessed_df, "arrived_at", outcomes_table),
            warehouse.spark,
        )
        first_notifications_df = (
            notifications_df.where(is_valid_notification())
            .groupBy(F.col("name").alias("file_name"))
            .agg(F.min(F.struct(order, "event_id")).alias("notice"))
        )
        staged_df = prune_to_batch_ranges(
            warehouse.read("staged_activities"), first_notifications_df, "file_name"
        )
        notified_rows_df = materialize_lookup(
            lookup_join(staged_df, first_notifications_df, ["file_name"])
        )
        new_rows_df = get_first_seen_records(
            notified_rows_df, warehouse.read("activities"), "notice"
        )
        # The append records each row's source notification, so a replayed batch reports the same counts.
        appended = append_activities(
            warehouse,
            new_rows_df.select(*ACTIVITY_COLUMNS, "notice.event_id", "file_name"),
            tag,
        )
        load_counts_df = (
            appended.rows.groupBy("event_id", "file_name")
            .count()
            .toDF("event_id", "name", "rows_appended")
        )
        if appended.row_count:
            warehouse.table("audit_events").append(
                build_completion_events(load_counts_df), tag
            )
        outcomes_table.append(
            _compute_notification_outcomes(
                notifications_df, notified_rows_df, load_counts_df
            ).select(*outcomes_table.schema.names),
            tag,
        )

    runner.for_each_input_batch(
        warehouse, name, "file_events", load_notified_files, order_matters=True
    )


def stream_load_and_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load arriving staging files, refresh the summary mart after each append, and return the mart.

    The mart is also rebuilt on startup, in case the previous run stopped between an append and its refresh.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)

    def load_and_refresh(batch_df: DataFrame, tag: WriteTag) -> None:
        _load_arrivals(warehouse, batch_df, tag)
        refresh_summary_mart(warehouse)

    rebuild_summary_mart(warehouse)
    stream_df = warehouse.arrivals("staged_activities", order_matters=True)
    runner.for_each_batch(warehouse, "load_and_refresh", stream_df, load_and_refresh)
    return warehouse.read("summary_mart")


def stream_athlete_weekly_totals(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load arriving staging files and incrementally update each athlete's stored weekly totals.

    The totals are computed from the full table only once. Returns the weeks with rows added since then.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    totals_table = warehouse.keyed_table("athlete_weekly_totals")

    def update_totals() -> None:
        catch_up(totals_table, warehouse.table("activities"), _compute_weekly_totals)

    def load_and_update_totals(batch_df: DataFrame, tag: WriteTag) -> None:
        _load_arrivals(warehouse, batch_df, tag)
        update_totals()

    update_totals()
    stream_df = warehouse.arrivals("staged_activities", order_matters=True)
    runner.for_each_batch(
        warehouse, "athlete_weekly_totals", stream_df, load_and_update_totals
    )
    total_km = to_kilometres(F.col("decametres")).alias("total_km")
    updated_weeks_df = totals_table.read().where("runs_added > 0")
    return updated_weeks_df.select(
        "athlete_id", "week", F.col("runs").alias("total_runs"), total_km, "runs_added"
    )


def _load_arrivals(warehouse: Warehouse, batch_df: DataFrame, tag: WriteTag) -> None:
    """Load pending extract output, then the batch's files, and record newly delivered files."""
    load_pending(warehouse, tag.writer)
    file_rows_df = batch_df.where("commit_version IS NULL")
    delivered_table = warehouse.table("delivered_files")
    load_files(warehouse, file_rows_df)
    file_names_df = file_rows_df.select("file_name").distinct()
    new_files_df = file_names_df.join(
        prune_to_batch_ranges(delivered_table.read(), file_names_df, "file_name"),
        "file_name",
        "left_anti",
    )
    may_be_late = delivered_table.version > 0
    recorded_df = delivered_table.append(
        _with_lateness(new_files_df, "file_name", delivered_table), tag
    ).rows
    if may_be_late and (late_count := recorded_df.where("is_late").count()):
        log.warning(
            "%d files came after a later one was loaded; see the table delivered_files",
            late_count,
        )


def _with_lateness(
    deliveries: DataFrame, order_col: str, history_table: Table
) -> DataFrame:
    """Add ``is_late`` and the high-water mark ``latest_before``.

    Each append to ``history_table`` carries the high-water mark forward, so only the last append is read.
    """
    last_append_df = history_table.read_commits(
        history_table.live_commits(after_version=history_table.version - 1)
    )
    high_water_mark = last_append_df.agg(
        F.max(F.greatest(order_col, "latest_before"))
    ).scalar()
    is_late = F.expr(f"coalesce({order_col} < latest_before, false)")
    return deliveries.withColumn("latest_before", high_water_mark).withColumn(
        "is_late", is_late
    )


def _compute_weekly_totals(activities: DataFrame, appended: bool) -> DataFrame:
    return weekly_distance(activities, "athlete_id").withColumn(
        "runs_added", F.expr("runs" if appended else "0L")
    )


def _compute_notification_outcomes(
    notifications_df: DataFrame, notified_rows_df: DataFrame, load_counts_df: DataFrame
) -> DataFrame:
    file_row_counts_df = notified_rows_df.groupBy("file_name").agg(
        F.count("*").alias("rows_read")
    )
    keyed_notifications_df = notifications_df.withColumn(
        "file_name", F.when(is_valid_notification(), F.col("name"))
    )
    status_sql = """CASE WHEN file_name IS NULL THEN 'rejected'
                     WHEN rows_read = 0 THEN 'missing_file'
                     WHEN rows_appended > 0 THEN 'appended'
                     ELSE 'nothing_new' END"""
    return (
        lookup_join(keyed_notifications_df, file_row_counts_df, ["file_name"], "left")
        .join(load_counts_df.drop("name"), "event_id", "left")
        .fillna(0, ["rows_read", "rows_appended"])
        .withColumn("status", F.expr(status_sql))
    )
