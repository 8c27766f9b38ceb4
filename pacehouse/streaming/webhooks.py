"""Streaming ingestion, deduplication and aggregation of webhook events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacehouse.functions.calendar import (
    add_seconds,
    from_epoch_seconds,
    truncate_to_hour,
    seconds_between,
)
from pacehouse.operators.pruning import prune_to_batch_ranges
from pacehouse.operators.skew import lookup_join
from pacehouse.operators.timeline import asof_join_forward, sessionize_intervals
from pacehouse.sources.tables import WriteTag
from pacehouse.sources.warehouse import Warehouse
from pacehouse.sources.webhooks import (
    ASPECT_TYPES,
    get_activity_events,
    parse_webhook_events,
)
from pacehouse.streaming import runner

# Session gap: a longer period of inactivity ends a burst of events.
BURST_GAP_SECONDS = 600

# A fetch matches a create event if it falls within this window around the event (bounds inclusive).
FETCH_SECONDS_BEFORE = 60
FETCH_SECONDS_AFTER = 3600


def webhook_intake_stream(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append every raw event to ``webhook_log``, and return the log with each payload's size and digest.

    Each micro-batch is one tagged append, so a restart neither loses nor duplicates rows.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    log_table = warehouse.table("webhook_log")
    runner.for_each_batch(
        warehouse, "webhook_log", warehouse.stream("webhook_events"), log_table.append
    )
    return log_table.read().selectExpr(
        "message_id",
        "athlete_id",
        "published_at",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_sha256",
    )


def stream_webhook_dedup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate messages on athlete and payload bytes, collapsing redeliveries and retries into one row per event."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    deduplicated_df = (
        warehouse.stream("webhook_events")
        .where("payload IS NOT NULL")
        .groupBy("athlete_id", F.sha2("payload", 256).alias("payload_sha256"))
        .agg(
            F.min(F.struct("published_at", "message_id"))["message_id"].alias(
                "message_id"
            ),
            F.min("published_at").alias("published_at"),
            F.count("*").alias("deliveries"),
            F.max("published_at").alias("last_published_at"),
        )
    )
    return runner.upsert_streaming_aggregate(
        warehouse, "webhook_calls", deduplicated_df
    ).read()


def stream_webhook_hourly_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count messages and bytes per UTC hour and kind: ``create``, ``update``, ``delete``, ``other`` or ``malformed``."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    counts_table = warehouse.keyed_table("webhook_hourly_counts")
    aspect = F.col("aspect_type")
    messages_df = parse_webhook_events(warehouse.stream("webhook_events")).select(
        "message_id",
        "athlete_id",
        truncate_to_hour("published_at").alias("hour_start"),
        F.when(aspect.isin(*ASPECT_TYPES), aspect)
        .when(F.col("well_formed"), "other")
        .otherwise("malformed")
        .alias("kind"),
        F.expr("coalesce(length(payload), 0) AS payload_bytes"),
    )

    def accumulate_counts(new_messages_df: DataFrame, tag: WriteTag) -> None:
        agg_exprs = [
            F.count("*").alias("messages"),
            F.sum("payload_bytes").alias("payload_bytes"),
        ]
        counts_table.accumulate(
            new_messages_df.groupBy(*counts_table.keys).agg(*agg_exprs), tag
        )

    runner.for_each_deduplicated_batch(
        warehouse, "webhook_hourly_counts", messages_df, "message_id", accumulate_counts
    )
    return counts_table.read()


def stream_trigger_bursts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each athlete's events into bursts with gaps of at most ten minutes; one extract covers a burst.

    Spark's session windows require a watermark and process each athlete in a single task. Bursts are stored in a
    table instead, so an arbitrarily late event can extend a burst or merge two.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    bursts_table = warehouse.keyed_table("trigger_bursts")

    def is_within_session_gap(min_seconds: Column, max_seconds: Column) -> Column:
        meets_lower_bound = F.col("last_published_at") >= F.timestamp_seconds(
            min_seconds - BURST_GAP_SECONDS
        )
        return meets_lower_bound & (
            F.col("first_published_at")
            <= F.timestamp_seconds(max_seconds + BURST_GAP_SECONDS + 1)
        )

    def merge_into_bursts(new_messages_df: DataFrame, tag: WriteTag) -> None:
        cutoff = add_seconds(F.min("published_at"), F.lit(-BURST_GAP_SECONDS)).alias(
            "earliest"
        )
        athlete_cutoffs_df = new_messages_df.groupBy("athlete_id").agg(cutoff)
        epoch_seconds_df = new_messages_df.selectExpr(
            "unix_seconds(published_at) AS second"
        ).dropna()
        candidate_bursts_df = prune_to_batch_ranges(
            bursts_table.read(), epoch_seconds_df, "second", is_within_session_gap
        )
        existing_bursts_df = lookup_join(
            candidate_bursts_df, athlete_cutoffs_df, ["athlete_id"]
        ).where("last_published_at >= earliest")
        new_intervals_df = new_messages_df.selectExpr(
            "athlete_id", "published_at", "published_at", "1L", "true"
        )
        intervals_df = existing_bursts_df.selectExpr(
            *bursts_table.schema.names, "false AS is_new"
        ).union(new_intervals_df)
        interval_end = add_seconds("last_published_at", F.lit(BURST_GAP_SECONDS))
        # Each interval contributes to its merged burst. An existing burst whose key changed also emits a tombstone.
        contributions_sql = """stack(2, session_start,      last_published_at, messages, is_new,
                             first_published_at, NULL,              0L,       NOT is_new AND is_swallowed)
                    AS (first_published_at, last_published_at, messages, is_change)"""
        merged_df = (
            sessionize_intervals(
                intervals_df, ["athlete_id"], "first_published_at", interval_end
            )
            .withColumn("is_swallowed", F.expr("first_published_at != session_start"))
            .selectExpr("athlete_id", contributions_sql)
            .where("messages > 0 OR is_change")
            .groupBy(*bursts_table.keys)
            .agg(
                F.max("last_published_at").alias("last_published_at"),
                F.sum("messages").alias("messages"),
                F.bool_or("is_change").alias("is_change"),
            )
        )
        bursts_table.upsert(merged_df.where("is_change").drop("is_change"), tag)

    messages_df = warehouse.stream("webhook_events").drop("payload")
    runner.for_each_deduplicated_batch(
        warehouse, "trigger_bursts", messages_df, "message_id", merge_into_bursts
    )
    return bursts_table.read().where("messages > 0")


def stream_activity_lifecycle(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each activity's current status and title from create, update and delete events in any order.

    Every value is a minimum or maximum over the activity's events, so ordering and duplicates have no effect. An
    event whose time is outside the timestamp range still counts, and that time is returned as null.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    latest_title_sql = "max(struct(event_seconds, message_id, new_title)) FILTER (WHERE is_update AND new_title IS NOT NULL)"
    timestamp_aggs = {
        "created_at": "min(event_seconds) FILTER (WHERE aspect_type = 'create')",
        "deleted_at": "min(event_seconds) FILTER (WHERE aspect_type = 'delete')",
        "last_event_at": "max(event_seconds)",
    }
    lifecycles_df = (
        get_activity_events(warehouse.stream("webhook_events"))
        .where("event_seconds IS NOT NULL")
        .selectExpr("*", "aspect_type = 'update' AS is_update")
        .groupBy("athlete_id", "object_id")
        .agg(
            *(
                from_epoch_seconds(F.expr(seconds_sql)).alias(name)
                for name, seconds_sql in timestamp_aggs.items()
            ),
            F.expr("bool_or(aspect_type = 'delete') AS was_deleted"),
            F.bool_or("is_update").alias("was_updated"),
            F.expr(latest_title_sql).alias("retitling"),
        )
        .selectExpr(
            "athlete_id",
            "object_id",
            "if(was_deleted, 'deleted', if(was_updated, 'updated', 'created')) AS status",
            "created_at",
            "deleted_at",
            "last_event_at",
            "retitling.new_title AS title",
        )
    )
    return runner.upsert_streaming_aggregate(
        warehouse, "activity_lifecycles", lifecycles_df
    ).read()


def stream_event_fetch_match(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Match each create event to the first fetch of its activity within an hour, or to null if there is none.

    A stream-stream outer join would delay unmatched events until the watermark passes, and drop late rows.
    Both sides are stored in a table instead, and an event is rematched when either side has new rows for its activity.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    matches_table = warehouse.keyed_table("create_call_matches")
    # Both streams share one schema: fetched_at is null for events; message_id and published_at are null for fetches.
    history_table = warehouse.table("calls_and_fetches", matches_table.schema)
    join_keys = ["athlete_id", "object_id"]

    def match_create_events(batch_df: DataFrame, tag: WriteTag) -> None:
        history_df = history_table.read()
        new_rows_df = history_table.append(batch_df, tag).rows
        pruned_history_df = prune_to_batch_ranges(history_df, new_rows_df, "object_id")
        affected_df = new_rows_df.unionByName(
            lookup_join(
                pruned_history_df,
                new_rows_df.select(*join_keys).distinct(),
                join_keys,
                "left_semi",
            )
        )
        events_df = (
            affected_df.where("message_id IS NOT NULL").drop("fetched_at").distinct()
        )
        fetches_df = affected_df.where("message_id IS NULL").select(
            *join_keys, "fetched_at"
        )

        window_start = add_seconds("published_at", F.lit(-FETCH_SECONDS_BEFORE))
        is_within_window = F.col("fetched_at") <= add_seconds(
            "published_at", F.lit(FETCH_SECONDS_AFTER)
        )
        joined_df = asof_join_forward(
            events_df,
            fetches_df,
            join_keys,
            window_start,
            "fetched_at",
            skewed_like=affected_df,
        )
        matches_table.upsert(
            joined_df.withColumn(
                "fetched_at", F.when(is_within_window, F.col("fetched_at"))
            ),
            tag,
        )

    create_events_df = get_activity_events(warehouse.stream("webhook_events"), "create")
    raw_activities_df = (
        warehouse.stream("raw_activities")
        .where("id IS NOT NULL")
        .withColumnRenamed("id", "object_id")
    )
    combined_df = create_events_df.unionByName(
        raw_activities_df, allowMissingColumns=True
    ).select(*matches_table.schema.names)
    runner.for_each_batch(
        warehouse, "create_call_matches", combined_df, match_create_events
    )
    return matches_table.read().withColumn(
        "wait_seconds", seconds_between("published_at", "fetched_at")
    )
