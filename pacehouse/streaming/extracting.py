"""Extract jobs triggered by events instead of a schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.operators.dedup import drop_existing_ids
from pacehouse.operators.flatten import flatten, is_complete
from pacehouse.operators.high_water import compute_batch_watermarks
from pacehouse.operators.skew import lookup_join
from pacehouse.plans.extract import (
    emit_file_notifications,
    extract,
    stage_rows,
    plan_staging_files,
)
from pacehouse.plans.load import load_pending
from pacehouse.plans.transform import rebuild_summary_mart, refresh_summary_mart
from pacehouse.scratch import materialize, materialize_lookup
from pacehouse.sources.sync_state import get_valid_watermarks
from pacehouse.sources.tables import KeyedTable, WriteTag
from pacehouse.sources.warehouse import Warehouse
from pacehouse.streaming import runner


def event_driven_extract(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run an athlete's extract whenever a webhook event arrives for them, regardless of its payload.

    Each staged file emits a notification to ``file_events``. Returns one row per athlete with an event: the distinct
    message count, the staged row count and the latest staged end time, falling back to the previous watermark.
    The saved watermark is the same timestamp, unless an invalid end time precedes the previous watermark:
    a saved watermark never decreases.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    name = "event_driven_extract"
    staging_table = warehouse.table("staged_activities")
    old_watermarks_df = get_valid_watermarks(warehouse.read("sync_states"))
    extract_on_calls(warehouse, name)

    triggers_df = warehouse.read("extract_triggers")
    message_counts_df = triggers_df.groupBy("athlete_id").agg(
        F.count_distinct("message_id").alias("messages")
    )
    staged_stats_df = (
        staging_table.read_commits(
            [
                commit
                for commit in staging_table.live_commits()
                if commit.tag.writer == name
            ]
        )
        .groupBy("athlete_id")
        .agg(F.count("*").alias("staged"), F.max("end_datetime").alias("last_end"))
    )
    return (
        message_counts_df.join(staged_stats_df, "athlete_id", "left")
        .join(old_watermarks_df, "athlete_id", "left")
        .selectExpr(
            "athlete_id",
            "messages",
            "coalesce(staged, 0) AS rows_staged",
            "coalesce(last_end, mark) AS mark",
        )
    )


def extract_on_calls(warehouse: Warehouse, name: str) -> None:
    """Run the streaming query for ``event_driven_extract`` under the given ``name``."""
    triggers_table = warehouse.table("extract_triggers")

    def extract_batch(batch_df: DataFrame, tag: WriteTag) -> None:
        extract(
            warehouse,
            triggers_table.append(batch_df, tag).rows,
            writer=name,
            forward_only=True,
            announce=True,
        )

    messages_df = warehouse.stream("webhook_events").select(
        *triggers_table.schema.names
    )
    runner.for_each_batch(warehouse, name, messages_df, extract_batch)


def event_driven_elt(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on webhook events: extract, load, then rebuild the mart.

    IDs are deduplicated against the table excluding this stream's own appends, so two athletes who fetch the
    same ID get the same result whether or not their events share a micro-batch. Returns the summary mart.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    name = "event_driven_elt"

    def run_pipeline(athletes_df: DataFrame, _: WriteTag) -> None:
        table = warehouse.table("activities")
        existing_df = table.read_with_seed(
            [commit for commit in table.live_commits() if commit.tag.writer != name]
        )
        extract(
            warehouse,
            materialize(athletes_df.distinct(), spark),
            existing_df,
            writer=name,
            forward_only=True,
        )
        load_pending(warehouse, name, existing_df)
        refresh_summary_mart(warehouse)

    rebuild_summary_mart(warehouse)
    runner.for_each_batch(
        warehouse,
        name,
        warehouse.stream("webhook_events").select("athlete_id"),
        run_pipeline,
    )
    return warehouse.read("summary_mart")


def stream_high_water_extract(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage source records as they arrive, advancing each athlete's watermark after every fetch batch.

    A complete record that is not already stored is accepted if it starts after the watermark from before its batch,
    and counted as late otherwise. Returns both counts and the final watermark for every athlete with a valid one.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    state_table = warehouse.keyed_table("high_water_marks")

    def stage_accepted_records(batch_df: DataFrame, tag: WriteTag) -> None:
        if state_table.last_step(tag.writer) == tag.step:
            return
        new_df = drop_existing_ids(batch_df, warehouse.read("activities"))
        with_state_df = lookup_join(
            new_df,
            _get_current_states(warehouse, state_table),
            ["athlete_id"],
            skewed_like=batch_df,
        )
        flagged_df = _flag_accepted_records(materialize(with_state_df, spark))
        accepted_df = flagged_df.where("accepted")
        staged = stage_rows(
            warehouse.table("staged_activities"),
            accepted_df,
            materialize_lookup(plan_staging_files(accepted_df)),
            tag,
        )
        emit_file_notifications(warehouse, staged.rows, tag)
        state_table.upsert(_compute_next_states(flagged_df), tag)

    source_df = warehouse.stream("raw_activities", order_matters=True).where(
        is_complete()
    )
    runner.for_each_batch(
        warehouse,
        "high_water_extract",
        flatten(source_df, "fetched_at"),
        stage_accepted_records,
    )
    states_df = _get_current_states(warehouse, state_table)
    return states_df.selectExpr(
        "athlete_id", "rows_accepted", "rows_behind", "mark AS final_mark"
    )


def _get_current_states(warehouse: Warehouse, state_table: KeyedTable) -> DataFrame:
    """Return the stream's state per athlete, initializing unseen athletes from their sync state."""
    existing_df = state_table.read()
    unseen_df = get_valid_watermarks(
        warehouse.read("sync_states").join(existing_df, "athlete_id", "left_anti")
    )
    return existing_df.unionByName(unseen_df, allowMissingColumns=True).fillna(
        0, ["rows_accepted", "rows_behind"]
    )


def _flag_accepted_records(records: DataFrame) -> DataFrame:
    """Add ``mark_before`` and ``accepted`` to records already joined with their athlete's state.

    The athlete's latest fetch batch stays open, since more of its records may arrive in the next micro-batch.
    Those records are compared with the watermark from before that fetch batch.
    """
    threshold_sql = """CASE WHEN end_datetime IS NULL THEN NULL
                   WHEN NOT fetched_at <=> open_batch THEN least(start_datetime, end_datetime)
                   WHEN start_datetime > mark_before_open THEN end_datetime END"""
    watermarks_df = materialize(
        compute_batch_watermarks(records.withColumn("gate", F.expr(threshold_sql)))
    )
    return (
        lookup_join(records, watermarks_df, ["athlete_id", "fetched_at"])
        .withColumn(
            "mark_before",
            F.expr("if(fetched_at = open_batch, mark_before_open, mark_before)"),
        )
        .withColumn("accepted", F.expr("start_datetime > mark_before"))
    )


def _compute_next_states(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.groupBy("athlete_id").agg(
        F.expr("max(rows_accepted) + count_if(accepted) AS rows_accepted"),
        F.expr("max(rows_behind) + count_if(NOT accepted) AS rows_behind"),
        F.expr(
            "greatest(max(mark), max(end_datetime) FILTER (WHERE accepted)) AS mark"
        ),
        F.max("fetched_at").alias("open_batch"),
        F.max_by("mark_before", "fetched_at").alias("mark_before_open"),
    )
