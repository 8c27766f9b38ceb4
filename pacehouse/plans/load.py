"""Load stage: append rows to the activity table, skipping ids that already exist.

The id check makes every load idempotent. Each append is a single atomic commit, so an interrupted load
writes either all of its rows or none.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacehouse.errors import stage
from pacehouse.functions.calendar import month_start, utc_date
from pacehouse.operators.dedup import (
    already_stored,
    get_first_seen_records,
    greatest_per_key,
    get_stored_ids,
)
from pacehouse.operators.flatten import flatten, is_complete
from pacehouse.operators.skew import lookup_join
from pacehouse.plans.ingest import quarantine_incomplete
from pacehouse.schemas import ACTIVITY_COLUMNS, STAGED_WITH_VERSION_SCHEMA
from pacehouse.scratch import materialize
from pacehouse.sources.legacy_parquet import decode_files
from pacehouse.sources.sync_state import save_watermarks
from pacehouse.sources.tables import FULL, UNTAGGED, Appended, WriteTag
from pacehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_staged_files(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all staging files in file name order and return the updated activity table."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    load_files(warehouse, warehouse.read("staged_activities"))
    return warehouse.read("activities")


def load_unique_ids(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the staged rows by id, append those with new ids, and return the appended rows.

    Each id's row comes from the first file that contains it, with ties broken by the activity columns in
    descending order. ``staged_copies`` counts the id's staged rows across all files.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    staged = warehouse.read("staged_activities")
    id_counts = staged.groupBy("id").agg(F.count("*").alias("staged_copies"))
    new_ids = id_counts.join(
        get_stored_ids(warehouse.read("activities"), staged), "id", "left_anti"
    )
    # Spark also applies the row_number limit before the shuffle, so no task receives all duplicates of an id.
    dedup_window = Window.partitionBy("id").orderBy(
        "file_name", *map(F.desc, ACTIVITY_COLUMNS)
    )
    deduplicated = (
        staged.withColumn("place", F.row_number().over(dedup_window))
        .where("place = 1")
        .drop("place")
    )
    return append_activities(warehouse, deduplicated.join(new_ids, "id")).rows


def drifted_file_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load legacy Parquet files with schema drift in arrival order and return the appended rows.

    A file that is unreadable or contains a null id is rejected entirely and recorded in ``rejected_files``.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return load_legacy_files(warehouse, warehouse.read("legacy_files")).rows


def history_backfill(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the full source history, ignoring watermarks, and return load statistics per month.

    Use this to bootstrap a new installation or recover from lost state. Each athlete's watermark is reset
    to their latest end time in the activity table.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    records = warehouse.read("raw_activities")
    quarantine_incomplete(warehouse, records)

    versions = flatten(records.where(is_complete()), "fetched_at")
    latest_versions = greatest_per_key(
        versions, ["id"], ["fetched_at", "start_datetime", "distance"]
    )
    existing_ids = (
        warehouse.read("activities")
        .select("id")
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )
    history = materialize(
        latest_versions.join(existing_ids, "id", "left").fillna({"is_stored": False})
    )
    append_activities(
        warehouse, history.where("NOT is_stored").select(*ACTIVITY_COLUMNS)
    )

    watermarks = (
        warehouse.read("activities")
        .groupBy("athlete_id")
        .agg(F.max("end_datetime").alias("new_mark"))
    )
    save_watermarks(
        warehouse.keyed_table("sync_states"), watermarks, forward_only=False
    )
    return history.groupBy(month_start(utc_date("start_datetime")).alias("month")).agg(
        F.count("*").alias("source_ids"),
        F.expr("count_if(is_stored) AS already_stored"),
        F.expr("count_if(NOT is_stored) AS appended"),
        F.expr("sum(if(is_stored, 0, distance)) AS appended_distance_m"),
    )


@stage("load")
def load_files(
    warehouse: Warehouse, staged: DataFrame, tag: WriteTag = UNTAGGED
) -> Appended:
    """Append whole staging files as if loaded sequentially in ascending ``file_name`` order."""
    new_records = get_first_seen_records(
        staged, warehouse.read("activities"), "file_name"
    )
    return append_activities(warehouse, new_records.select(*ACTIVITY_COLUMNS), tag)


@stage("load")
def load_legacy_files(warehouse: Warehouse, files: DataFrame) -> Appended:
    """Decode whole Parquet files and append them as if loaded sequentially in ascending ``file_id`` order."""
    decoded = materialize(decode_files(files))
    rejection_reasons = decoded.where("rejection IS NOT NULL").selectExpr(
        "file_id", "rejection AS reason"
    )
    warehouse.table("rejected_files").replace(
        files.drop("content").join(rejection_reasons, "file_id")
    )
    accepted = warehouse.without_barred(
        decoded.where("rejection IS NULL").drop("rejection")
    )
    return append_activities(
        warehouse,
        get_first_seen_records(accepted, warehouse.read("activities"), "file_id"),
    )


@stage("load")
def load_pending(
    warehouse: Warehouse, writer: str, stored: DataFrame | None = None
) -> int:
    """Incrementally load the rows staged since ``writer``'s last load and return the appended row count.

    Ids are rechecked against ``stored``, which defaults to the full activity table.
    """
    staging = warehouse.table("staged_activities", STAGED_WITH_VERSION_SCHEMA)
    activities = warehouse.table("activities")
    loaded_version = activities.last_step(writer) or 0
    pending_commits = staging.live_commits(after_version=loaded_version)
    if not pending_commits:
        return 0
    staged = warehouse.without_barred(staging.read_commits(pending_commits))
    tag = WriteTag(writer, pending_commits[-1].version)
    if pending_commits[0].kind == FULL:
        # A full rewrite merged the extracted files with all others, so files may overlap or already be loaded.
        return load_files(
            warehouse,
            staged.where(f"staged_in IS NULL OR staged_in > {loaded_version}"),
            tag,
        ).row_count
    existing_ids = already_stored(
        activities.read() if stored is None else stored, staged
    )
    new_records = lookup_join(staged, existing_ids, ["id"], "left_anti")
    return append_activities(
        warehouse, new_records.select(*ACTIVITY_COLUMNS), tag
    ).row_count


@stage("load")
def append_activities(
    warehouse: Warehouse, rows: DataFrame, tag: WriteTag = UNTAGGED
) -> Appended:
    """Append to the activity table, matching columns by name. A null id fails the whole append."""
    required_id = F.coalesce(
        "id", F.raise_error("An activity without an id cannot be stored")
    )
    appended = warehouse.table("activities").append(
        rows.withColumn("id", required_id), tag
    )
    log.info("Appended %d rows to the activity table", appended.row_count)
    return appended
